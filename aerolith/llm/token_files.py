"""Write token ids to compressed files and read them back.

Documents are stored in ascending id order in packs of a few MB. Each
document is a zstandard frame of its own, so a short document can be read
without its neighbours; a dictionary trained on serialised id arrays, shared
by all frames, makes up for their small size. A pack is one row of a Parquet
folder: ``part`` and ``pack`` (its place), ``dictionary`` (SHA-256 of the
dictionary), ``doc_ids``, ``offsets`` (where each frame begins in ``frames``,
and the end), ``n_tokens`` per document, and ``frames``. The dictionary itself
lies beside them. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolith.llm.bpe_counts import byte_letters
from aerolith.llm.memo import Memo
from aerolith.session import stored

PACK_BYTES = 4 << 20
DICTIONARY_BYTES = 32 << 10
# About so many documents, and no more than so many ids from any place of each, train the dictionary.
TRAINING_DOCS = 1000
TRAINING_IDS = 1024

_PACKS = pa.schema([("part", pa.int32()), ("pack", pa.int32()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                    ("offsets", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("frames", pa.large_binary())])
_PACK_COLUMNS = "part int, pack int, dictionary string, doc_ids array<long>, offsets array<long>, n_tokens array<long>, frames binary"


class TextEncoder:
    """Ids of a vocabulary that drops white space, as bytes.

    Such a vocabulary encodes what stands between spaces separately, so
    each word is encoded once and remembered. Closing punctuation is cut off
    first, because it makes the same word look new.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.stems = Memo(self._encode_stem, 250_000)
        self.words = Memo(self._encode_word, 250_000)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_stem(self, stem: str) -> bytes:
        """Composed lower-case letters are one piece, which the vocabulary's
        model can take directly."""
        if not stem.isalpha() or not unicodedata.is_normalized("NFC", stem):
            return self._encode(stem)
        piece = stem.encode().decode("latin-1").translate(self.letters)
        return np.array([token.id for token in self.model.tokenize(piece)], "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        stem = word.rstrip(".,;:!?*#%&$")
        if stem.isalpha() and "Σ" not in stem:
            return self.stems[stem.lower()] + (self.stems[word[len(stem):]] if len(stem) < len(word) else b"")
        return self._encode(word) if word else b""

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def _encoder(vocabulary: str) -> TextEncoder:
    """One encoder per worker process, shared by its tasks."""
    return TextEncoder(vocabulary)


def _train(docs: DataFrame, vocabulary: str, end_id: int) -> bytes:
    """A dictionary from a sample that the ids alone determine, or nothing if
    there is too little to learn from."""
    share = min(1.0, TRAINING_DOCS / max(docs.count(), 1))
    places = F.greatest(F.char_length("text") - 4 * TRAINING_IDS, F.lit(0)) + 1
    begin = (F.pmod(F.xxhash64("doc_id", F.lit("place")), places) + 1).cast("int")
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.substring(F.col("text"), begin, F.lit(4 * TRAINING_IDS)).alias("text")).limit(2 * TRAINING_DOCS)
    encoder = _encoder(vocabulary)
    arrays = [encoder.encode(row.text or "")[: 4 * TRAINING_IDS] + np.array([end_id], "<u4").tobytes() for row in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _pack(vocabulary: Broadcast, dictionary: bytes, end_id: int):
    name, end = hashlib.sha256(dictionary).hexdigest(), np.array([end_id], "<u4").tobytes()

    def row(part: int, pack: int, docs: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ids, counts, frames = zip(*docs)
        offsets = [0, *np.cumsum([len(f) for f in frames]).tolist()]
        return pa.RecordBatch.from_pylist([dict(zip(_PACKS.names, (part, pack, name, ids, offsets, counts, b"".join(frames))))], _PACKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        part, pack, docs, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                docs.append((doc_id, len(ids) // 4, compressor.compress(ids)))
                size += len(docs[-1][2])
                if size >= PACK_BYTES:
                    yield row(part, pack, docs)
                    pack, docs, size = pack + 1, [], 0
        if docs:
            yield row(part, pack, docs)
    return run


def write_tokens(docs: DataFrame, path: str, vocabulary_path: str, end_id: int) -> None:
    """Encode each whole text of (doc_id, text), append ``end_id`` and write
    the documents in ascending id order to the new folder ``path``.

    ``vocabulary_path`` names a file of the tokenizers library whose
    vocabulary drops white space. Null texts count as empty and hold the end
    id alone. Repeated ids stay, side by side; null ids come first.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = _train(docs, vocabulary.value, end_id)
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))], "sha256 string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    # Ranges are cut on the stored ids, before any text is encoded.
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(_pack(vocabulary, dictionary, end_id), _PACK_COLUMNS).write.option("compression", "none").parquet(f"{path}/packs")


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r.sha256: bytes(r.dictionary) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, read from its own frame; None if absent."""
    place = F.array_position("doc_ids", doc_id).cast("int")
    frame = F.expr("substring(frames, cast(offsets[place - 1] as int) + 1, cast(offsets[place] - offsets[place - 1] as int))")
    found = spark.read.parquet(f"{path}/packs").withColumn("place", place).where("place > 0").select("dictionary", frame.alias("frame")).head()
    return found and np.frombuffer(_decompressor(_dictionaries(spark, path)[found.dictionary]).decompress(found.frame), "<u4")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32, and the ids themselves if asked for."""
    dictionaries = _dictionaries(spark, path)
    columns = "part int, pack int, doc_id long, before long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in range(len(batch)):
                offsets, frames = batch["offsets"][pack].as_py(), memoryview(batch["frames"][pack].as_buffer())
                reader = _decompressor(dictionaries[batch["dictionary"][pack].as_py()])
                arrays = [reader.decompress(frames[a:b]) for a, b in zip(offsets, offsets[1:])]
                counts = np.array([len(a) // 4 for a in arrays], np.int64)
                out = {"part": pa.array([batch["part"][pack].as_py()] * len(arrays), pa.int32()),
                       "pack": pa.array([batch["pack"][pack].as_py()] * len(arrays), pa.int32()),
                       "doc_id": pa.array(batch["doc_ids"][pack].as_py(), pa.int64()), "before": np.cumsum(counts) - counts,
                       "n_tokens": counts, "ids_crc32": np.array([zlib.crc32(a) for a in arrays], np.int64)}
                if with_ids:
                    out["ids"] = pa.array([np.frombuffer(a, "<u4").astype(np.int64) for a in arrays], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(out)

    packs = spark.read.parquet(f"{path}/packs")
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda s, n: s + n)
    sizes = packs.select("part", "pack", total.alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(
        F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum("size").over(Window.partitionBy("part").orderBy("pack").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(sizes.withColumn("within", within).join(parts, "part").select(
        "part", "pack", (F.col("part_start") + F.col("within")).alias("pack_start")), "pack-starts")
    read = packs.select("part", "pack", "dictionary", "doc_ids", "offsets", "frames").mapInArrow(unpack, columns).join(starts, ["part", "pack"])
    return read.select("doc_id", (F.col("pack_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
