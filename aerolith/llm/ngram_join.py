"""Link documents whose sets of word n-grams are similar (exact Jaccard join).

The overlaps of all pairs are the product of the document by n-gram matrix
with its transpose. Bounds on the sizes keep that product small without
losing a pair:

1. Documents with equal sets form one class with one representative.
2. Two linked sets of which one has n n-grams share more than n - L of them,
   with L = n - ceil(0.75 n) + 1. So a document with L n-grams that no other
   class holds has no partner. Most documents leave here. Each task counts in
   its share of the n-grams, and two fifths of them are enough to tell.
3. With the rarest n-grams first, linked documents share one of their first
   L. Chains of such shared n-grams give groups outside of which no links exist.
4. Each group's matrix is multiplied block by block, adding up the overlap
   counts, and pairs below the bound for their sizes are discarded. Only a
   spanning forest of the links leaves a task.

All joins merge sorted rows. Their tables grow with the documents, and a table
that Spark takes for small would pass through the driver to be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.components import connected_components
from aerolith.llm.membership import possible_members
from aerolith.llm.words import mix, word_blocks
from aerolith.session import stored

# Linked if the intersection is at least this percentage of the union.
PERCENT = 75
# Share of all hash values that is searched for n-grams of one class.
_COUNTED = np.uint64(int(0.4 * 2**64))
# A Python worker holds the n-grams of so many documents at a time.
_DOCS_AT_ONCE = 2048
# So many tasks for each core find the n-grams that one class holds.
_TASKS_PER_CORE = 4
# Small groups are put together in tasks that read about this many n-grams.
_TASK_NGRAMS = 500_000
_BLOCK_DOCS = 128
_BLOCK_COLUMNS = 4096


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text. A shorter text is one
    n-gram as a whole, one without words has none."""
    for block in word_blocks(texts, lower=True):
        windows = block.windows(size)
        for _, start, end in block:
            if end - start >= size:
                yield np.unique(windows[start: end - size + 1])
            else:
                length = np.uint64(end - start)
                yield mix(mix(np.cumsum(block.hashes[start: end] * (np.arange(end - start, dtype=np.uint64) * np.uint64(2) + np.uint64(1)))[-1:]) + length)


def _signature(ngrams: np.ndarray) -> tuple[int, int]:
    return tuple(int(mix(ngrams ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, _DOCS_AT_ONCE) for batch in batches for i in range(0, len(batch), _DOCS_AT_ONCE))


def _sizes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            rows = [(len(s), *_signature(s)) for s in ngram_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3))],
                                             ["doc_id", "n", "class", "check"])
    return run


def _counted_ngrams(size: int):
    """The counted n-grams with the classes that hold them. Two classes are
    enough to show that an n-gram is shared, so no n-gram is sent more than
    twice at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = {}
            for ngrams in ngram_sets(batch["text"], size):
                sets.setdefault(_signature(ngrams)[0], ngrams[: np.searchsorted(ngrams, _COUNTED)].copy())
            ngrams = np.concatenate(list(sets.values()))
            classes = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in sets.values()])
            order = np.argsort(ngrams, kind="stable")
            ngrams, classes = ngrams[order], classes[order]
            third = np.concatenate(([False, False], ngrams[2:] == ngrams[:-2]))[: len(ngrams)]
            yield pa.RecordBatch.from_arrays([pa.array(ngrams[~third].view(np.int64)), pa.array(classes[~third])], ["ngram", "class"])
    return run


def _single_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by n-gram, the class of each n-gram that one class holds."""
    ngrams, classes = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            ngrams, classes = np.append(ngrams, batch["ngram"].to_numpy()), np.append(classes, batch["class"].to_numpy())
            # The last n-gram may go on in the next batch; two of its classes tell whether it is shared.
            last = int(np.searchsorted(ngrams, ngrams[-1]))
            yield _held_by_one(ngrams[:last], classes[:last])
            ngrams, classes = ngrams[-1:].repeat(2), np.array([classes[last:].min(), classes[last:].max()])
    yield _held_by_one(ngrams, classes)


def _held_by_one(ngrams: np.ndarray, classes: np.ndarray) -> pa.RecordBatch:
    firsts = np.flatnonzero(np.diff(ngrams, prepend=ngrams[:1] - 1))
    low, high = (f.reduceat(classes, firsts) if len(firsts) else classes for f in (np.minimum, np.maximum))
    return pa.RecordBatch.from_arrays([pa.array(low[low == high])], ["class"])


def _read_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = list(ngram_sets(batch["text"], size))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([_signature(s)[0] for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "class", "ngrams"])
    return run


def _forest(docs: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what the overlaps connect, each to the smallest id."""
    sizes = np.array([len(s) for s in sets])
    values, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [first, first + _BLOCK_COLUMNS])
        part = np.zeros((len(sets), _BLOCK_COLUMNS), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        overlap += part @ part.T
    linked = (100 + PERCENT) * overlap >= PERCENT * (sizes[:, None] + sizes)
    left = np.ones(len(sets), bool)
    for start in np.argsort(docs):
        if left[start]:
            reached = np.zeros(len(sets), bool)
            new = np.arange(len(sets)) == start
            while new.any():
                reached |= new
                new = linked[new].any(0) & ~reached
            left &= ~reached
            reached[start] = False
            yield from ((int(docs[start]), int(d)) for d in docs[reached])


def _multiply(table: pa.Table) -> pa.Table:
    table = table.sort_by("group")
    groups, docs = table["group"].to_numpy(), table["doc_id"].to_numpy()
    ngrams = table["ngrams"].combine_chunks()
    ngrams = ngrams.chunk(0) if isinstance(ngrams, pa.ChunkedArray) else ngrams
    links = []
    cuts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    for a, b in zip(cuts, cuts[1:]):
        links += _forest(docs[a:b], [ngrams[int(i)].values.to_numpy() for i in range(a, b)])
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, component): documents chained by n-grams among their rarest L."""
    entries = sets.select("doc_id", F.size("ngrams").alias("n"), F.explode("ngrams").alias("ngram"))
    held = entries.groupBy("ngram").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    common = stored(entries.join(held.hint("merge"), "ngram").groupBy("doc_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("held", "ngram"))).alias("common")), "ngram-common")
    # What only this document holds comes first in its order, and needs no partner.
    open_places = _prefix(F.col("n")) - (F.col("n") - F.size("common"))
    keys = stored(common.where(open_places > 0).select(
        "doc_id", F.explode(F.slice("common", F.lit(1), open_places.cast("int"))).alias("c")).select("doc_id", "c.ngram"), "ngram-prefixes")
    first = keys.groupBy("ngram").agg(F.min("doc_id").alias("first"))
    return connected_components(keys.join(first.hint("merge"), "ngram").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def _prefix(n: Column) -> Column:
    return n - F.ceil(n * PERCENT / 100) + 1


def join_similar(docs: DataFrame, size: int = 5) -> DataFrame:
    """Components of documents linked by at least 75 % Jaccard similarity.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns
    one row per input row: doc_id, n_shingles (size of its set) and
    component_id (the smallest doc_id that links reach, itself included).
    Words are divided by white space, A to Z in either case. Null texts and
    texts without words have an empty set and are linked with nothing.
    Repeated rows come back repeated.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sizes = stored(docs.mapInArrow(_sizes(size), "doc_id long, n long, class long, check long"), "ngram-sizes")
    classes = sizes.where("n > 0").groupBy("class", "check", "n").agg(F.min("doc_id").alias("first"))
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    # Every task sends a count for each class, so their number does not grow with the documents.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    single = (docs.mapInArrow(_counted_ngrams(size), "ngram long, class long")
              .repartition(_TASKS_PER_CORE * cores, "ngram").sortWithinPartitions("ngram").mapInArrow(_single_ngrams, "class long")
              .groupBy("class").agg(F.count(F.lit(1)).alias("single")))
    open_classes = stored(classes.join(single.hint("merge"), "class", "left").where(F.coalesce("single", F.lit(0)) < _prefix(F.col("n")))
                          .select("class", F.col("first").alias("doc_id")), "ngram-candidates")
    candidates = possible_members(docs, "doc_id", open_classes.select("doc_id"), _read_sets(size), "doc_id long, class long, ngrams array<long>")
    sets = stored(candidates.join(open_classes.hint("merge"), ["doc_id", "class"]).select("doc_id", "ngrams").dropDuplicates(["doc_id"]), "ngram-sets")
    groups = _candidate_groups(sets)
    # Small groups share a task; large ones are cut into blocks, and every pair of blocks is a task.
    counts = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_DOCS).cast("int").alias("cuts"))
    placed = groups.join(counts.hint("merge"), "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).select(
        "node", F.col("component").alias("group"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("component"), F.lit(max(8 * cores, total // _TASK_NGRAMS)))).otherwise(-1 - F.col("component")).alias("task"))
    links = (tasks.join(sets.hint("merge"), F.col("node") == F.col("doc_id")).select("task", "i", "j", "group", "doc_id", "ngrams")
             .groupBy("task", "i", "j").applyInArrow(_multiply, "a long, b long"))
    linked = connected_components(stored(links, "ngram-links"))
    named = stored(classes.join(linked.hint("merge"), F.col("first") == F.col("node"), "left").select(
        "class", "check", "n", F.coalesce("component", "first").alias("component")), "ngram-components")
    return sizes.join(named.hint("merge"), ["class", "check", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, joined: DataFrame) -> DataFrame:
    """``docs`` with one document of each component that ``join_similar``
    found. The one with the smallest id stays, once even if its row is
    repeated."""
    ids = joined.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    others = ids.where("doc_id <> component_id").select("doc_id")
    repeated = stored(ids.where("doc_id = component_id and rows > 1").select("doc_id"), "ngram-repeated")
    left = docs.join(stored(others, "ngram-others"), "doc_id", "left_anti")
    if not repeated.head(1):
        return left.select(docs.columns)
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
