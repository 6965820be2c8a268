"""Count the tokens of byte-pair encoding with a finite-state transducer.

Encoding needs no merging when read from left to right: each prefix of a
piece has one last token, namely the ending that is a token and stands in a
valid pair with the last token before it. Which ending that is depends only
on as many bytes back as a longer token could still reach. Those bytes and
their last tokens are the state; each transition carries the change in the
number of tokens. States and transitions are compiled when first met and then
reused, so frequent text costs one table look-up per byte, or per word.

Long texts are cut into chunks. A chunk doesn't know the state it starts in,
but after the first change from a word to white space the state no longer
depends on it. So its map from start state to end state and count is: the
text before that point, the tokens counted up to the last such point, and the
text after it. Two neighbouring maps compose into one of the same form, and
the maps of a document are composed pairwise.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.memo import Memo

CHUNK_CHARS = 1 << 16

# The pre-tokenizer pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Unicode's white space. A new piece begins wherever it follows another character.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_RESET = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LAST_RESET = re.compile(f"(?s).*{_RESET.pattern}")

_MAP = "struct<head:string,tokens:long,tail:string>"
_MAP_ARROW = pa.struct([("head", pa.string()), ("tokens", pa.int64()), ("tail", pa.string())])


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in vocabulary files: bytes
    that print as themselves, then the others from code point 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Token counts of a byte-level BPE vocabulary (text of a tokenizers JSON file)."""

    max_states = 300_000

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or "(?!)")
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for pair in self.rank:
            self.parts.setdefault(pair[0] + pair[1], pair)
        self.tokens = {bytes([b]) for b in range(256)} | set(self.parts)
        self.beginnings = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.left_edge = Memo(lambda token: self._edge(token, False), len(self.tokens))
        self.right_edge = Memo(lambda token: self._edge(token, True), len(self.tokens))
        self.pairs = Memo(self._fits, 400_000)
        self._clear()

    def _clear(self) -> None:
        # A state: the bytes that a longer token could still cover, and for each place in them the last token and the count, relative to now.
        self.ids = {(b"", ((b"", 0),)): 0}
        self.states = [(b"", ((b"", 0),))]
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def _edge(self, token: bytes, right: bool) -> list[tuple[bytes, float, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged,
        each with the ranks at which it arose and was merged on."""
        out, until = [], float("inf")
        while token in self.parts:
            made = self.rank[self.parts[token]]
            out.append((token, made, until))
            token, until = self.parts[token][right], made
        return [*out, (token, -1, until)]

    def _fits(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether two tokens can be neighbours: no merge across their border
        comes before the merges that build them. Of equal merges the left
        one comes first."""
        right = self.left_edge[pair[1]]
        for a, a_from, a_to in self.right_edge[pair[0]]:
            for b, b_from, b_to in right:
                if a_from < b_to and b_from < a_to and (a, b) in self.rank:
                    rank = self.rank[a, b]
                    if a_from < rank < a_to and b_from < rank <= b_to:
                        return False
        return True

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        reach, places = self.states[state]
        text = reach + bytes([byte])
        # places[i] belongs to the prefix that ends before text[i].
        for start in range(len(text)):
            token = text[start:]
            before, count = places[start]
            if token in self.tokens and (not before or self.pairs[before, token]):
                break
        change = count + 1
        keep = next((i for i in range(len(text)) if text[i:] in self.beginnings), len(text))
        places = (*((t, n - change) for t, n in places), (token, 0))[keep:]
        key = (text[keep:], places)
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        self.steps[state][byte] = out = (self.ids[key], change)
        return out

    def count_piece(self, piece: bytes) -> int:
        """Run the transducer over one piece and add up its annotations."""
        if len(self.states) > self.max_states:
            self._clear()
        state = tokens = 0
        for byte in piece:
            state, change = self.steps[state].get(byte) or self._step(state, byte)
            tokens += change
        return tokens

    def count_run(self, run: str) -> int:
        """Tokens of a run of white space with the word after it."""
        parts = self.special.split(run)
        return len(parts) - 1 + sum(self.count_piece(piece.encode()) for part in parts for piece in PIECES.findall(part))


@cache
def _counter(vocabulary: str) -> Memo:
    return Memo(Transducer(vocabulary).count_run, 400_000)


def count_tokens(text: str, vocabulary: str) -> int:
    """Tokens of a text that begins in the start state."""
    return sum(map(_counter(vocabulary).__getitem__, _RUN.findall(text)))


def chunk_map(text: str, vocabulary: str) -> tuple[str, int | None, str]:
    """(text before the first reset, tokens between the first and the last,
    text after the last); the count is None if there is no reset."""
    first = _RESET.search(text)
    if not first:
        return text, None, ""
    last = _LAST_RESET.match(text).end()
    return text[: first.start()], count_tokens(text[first.start(): last], vocabulary), text[last:]


def compose(left: tuple, right: tuple, vocabulary: str) -> tuple[str, int | None, str]:
    """The map of two neighbouring chunks from the maps of each."""
    if left[1] is not None and right[1] is not None:
        return left[0], left[1] + count_tokens(left[2] + right[0], vocabulary) + right[1], right[2]
    border = chunk_map((left[0] if left[1] is None else left[2]) + right[0], vocabulary)
    if left[1] is None and right[1] is None:
        return border
    if left[1] is None:
        return border[0], right[1] + (0 if border[1] is None else border[1] + count_tokens(border[2], vocabulary)), right[2]
    if border[1] is None:
        return left[0], left[1], border[0]
    return left[0], left[1] + count_tokens(border[0], vocabulary) + border[1], border[2]


def apply_map(chunks: tuple[str, int | None, str], vocabulary: str) -> int:
    """Tokens when the mapped text begins in the start state."""
    return count_tokens(chunks[0], vocabulary) + (chunks[1] or 0) + count_tokens(chunks[2], vocabulary)


def _map_chunks(vocabulary: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for text, whole in zip(batch["text"], batch["whole"]):
                found = ("", count_tokens(text.as_py(), vocabulary.value), "") if whole.as_py() else chunk_map(text.as_py(), vocabulary.value)
                maps.append(dict(zip(("head", "tokens", "tail"), found)))
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("doc_id", "text_hash", "n_bytes", "chunk")] + [pa.array(maps, _MAP_ARROW)],
                ["doc_id", "text_hash", "n_bytes", "chunk", "map"])
    return run


def _compose_all(vocabulary: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = []
            for chunks in batch["chunks"]:
                maps = [(c["map"]["head"], c["map"]["tokens"], c["map"]["tail"]) for c in chunks.as_py()]
                while len(maps) > 1:
                    pairs = [compose(a, b, vocabulary.value) for a, b in zip(maps[::2], maps[1::2])]
                    maps = pairs + maps[len(maps) - len(maps) % 2:]
                tokens.append(apply_map(maps[0], vocabulary.value))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["rows"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                                             ["doc_id", "rows", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, vocabulary_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each whole text.

    ``vocabulary_path`` names a byte-level BPE file of the tokenizers
    library; the counts equal the library's without added special tokens.
    Null counts as an empty text with 0 tokens. Repeated rows come back
    repeated, and rows that share an id but not the text stay apart.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    text = F.coalesce("text", F.lit(""))
    pieces = F.greatest(F.lit(1), F.ceil(F.char_length(text) / chunk_chars)).cast("int")
    chunks = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes"),
                          text.alias("all"), pieces.alias("pieces"))
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .select("doc_id", "text_hash", "n_bytes", "chunk", (F.col("pieces") == 1).alias("whole"),
                      F.when(F.col("pieces") == 1, F.col("all"))
                      .otherwise(F.substring("all", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars))).alias("text")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    mapped = chunks.mapInArrow(_map_chunks(vocabulary), f"doc_id {id_type}, text_hash long, n_bytes long, chunk int, map {_MAP}")
    grouped = mapped.groupBy("doc_id", "text_hash").agg(
        F.sum((F.col("chunk") == 0).cast("int")).cast("int").alias("rows"), F.max("n_bytes").alias("n_bytes"),
        F.array_sort(F.collect_set(F.struct("chunk", "map"))).alias("chunks"))
    counted = grouped.select("doc_id", "rows", "n_bytes", "chunks").mapInArrow(
        _compose_all(vocabulary), f"doc_id {id_type}, rows int, n_bytes long, n_tokens long")
    return counted.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("_row", "rows")
