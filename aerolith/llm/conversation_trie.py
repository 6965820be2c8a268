"""Find what conversations begin with in common, as a trie of their turns.

Training or serving conversations together can compute a shared beginning
once. The trie says where beginnings part and how much each one saves.

Conversations are dealt to shards of about a thousand, and long ones are cut
into segments of 64 turns. Within a shard each conversation is one bit. An
index maps every (position, turn) to the bitset of the conversations that have
it there. From the root down, a node's bitset is intersected with the index at
the next position: each non-empty result is a child, its popcount the number
of conversations, and the bits of those that stop there its end list. A node's
key is the same in every shard, so Spark adds the shards up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.session import stored

_SHARD_CONVERSATIONS = 1024
_SEGMENT_TURNS = 64
_IDS_IN_CHUNK = 10_000
_NODES = ("node struct<a: long, b: long>, parent struct<a: long, b: long>, depth long, conv_id long, n_convs long, size long, "
          "ends array<long>")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, depth 0 included: hashes of the
    turn (a, b) and of all turns so far (path_a, path_b)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn", F.octet_length(text).cast("long").alias("size"),
        *[F.xxhash64(F.lit(lane), role, text).alias(name) for lane, name in enumerate("ab")])
    roots = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(content.schema["turn"].dataType).alias("turn"),
        *[F.lit(0).cast("long").alias(name) for name in ("size", "a", "b")])
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (roots.unionByName(content).withColumn("depth", F.row_number().over(order).cast("long") - 1)
              .withColumn("ends", F.lead("kind").over(order).isNull()))
    for name in "ab":
        placed = placed.withColumn(name, F.when(F.col("kind") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("depth", name)))
    return placed.select("conv_id", "depth", "size", "a", "b", "ends", *[F.bit_xor(name).over(so_far).alias(f"path_{name}") for name in "ab"])


def _walk(table: pa.Table) -> pa.Table:
    """The nodes that one segment of a shard's conversations adds."""
    rows = table.sort_by([("conv_id", "ascending"), ("depth", "ascending")]).to_pydict()
    ids = sorted(set(rows["conv_id"]))
    bit = {conv: i for i, conv in enumerate(ids)}
    index, turn_of, stops, starts = defaultdict(int), {}, defaultdict(int), defaultdict(int)
    present = defaultdict(int)
    top = min(rows["depth"])
    for conv, depth, size, a, b, ends, path_a, path_b in zip(*(rows[c] for c in ("conv_id", "depth", "size", "a", "b", "ends", "path_a", "path_b"))):
        own = 1 << bit[conv]
        index[depth, a, b] |= own
        present[depth] |= own
        turn_of[bit[conv], depth] = a, b, size
        if ends:
            stops[depth] |= own
        if depth == top:
            starts[path_a ^ a, path_b ^ b] |= own
    found = []
    open_nodes = [(members, top, key) for key, members in starts.items()]
    while open_nodes:
        members, depth, key = open_nodes.pop()
        left = members & present[depth]
        while left:
            first = (left & -left).bit_length() - 1
            a, b, size = turn_of[first, depth]
            child = members & index[depth, a, b]
            left ^= child
            name = key[0] ^ a, key[1] ^ b
            found.append((name, key if depth else None, depth, ids[first], child.bit_count(), size, _members(child & stops[depth], ids)))
            open_nodes.append((child, depth + 1, name))
    pairs = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    keys = [pa.array([None if n[i] is None else {"a": n[i][0], "b": n[i][1]} for n in found], pairs) for i in (0, 1)]
    return pa.Table.from_arrays([*keys, *(pa.array([n[i] for n in found], pa.int64()) for i in range(2, 6)),
                                 pa.array([n[6] for n in found], pa.list_(pa.int64()))],
                                ["node", "parent", "depth", "conv_id", "n_convs", "size", "ends"])


def _members(bits: int, ids: list[int]) -> list[int]:
    found = []
    while bits:
        found.append(ids[(bits & -bits).bit_length() - 1])
        bits &= bits - 1
    return found


def _below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Sums over the subtree of each node.

    What a node adds is booked in its smallest conversation, which is also a
    member of every node above. So a subtree's sum is what its members have
    booked from the subtree's top on.
    """
    booked = nodes.select("conv_id", "depth", F.lit(0).alias("kind"), F.lit(None).cast("struct<a: long, b: long>").alias("node"),
                          F.col("n_children").isNull().cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    places = paths.select("conv_id", "depth", F.lit(1).alias("kind"), F.struct(F.col("path_a").alias("a"), F.col("path_b").alias("b")).alias("node"),
                          F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth"), "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = booked.unionByName(places).select("kind", "node", *[F.sum(c).over(from_here).alias(c) for c in ("leaves", "saved")])
    return sums.where("kind = 1").groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations as two tables.

    ``turns`` needs conv_id (whole number), turn, role and text; other columns
    are ignored. A conversation's turns count in the order of ``turn``, null
    first; those with equal numbers in an order that depends on their content
    alone. Null roles and texts count as empty, rows without conv_id as absent.
    ``conversations`` (conv_id) may name more conversations, which then have no
    turns. Rows that are repeated are turns of their own. Empty tables give
    empty results.

    The nodes: node (a key), parent (null for the root), depth, conv_id (its
    smallest conversation), parent_conv_id, n_convs (conversations that begin
    this way), n_children, n_leaves (nodes without children in its subtree) and
    saved_bytes (text that need not be computed again in its subtree: each
    node's last text for all conversations but one).
    The ends: node and conv_id, one row per conversation, at its last turn.

    Texts stay where they are: only hashes and sizes are shuffled. A task holds
    64 turns of about a thousand conversations, however long these are.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    paths = stored(_paths(turns, ids), "trie-paths")
    shards = max(1, paths.where("depth = 0").count() // _SHARD_CONVERSATIONS)
    local = stored(paths.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)), F.floor(F.col("depth") / _SEGMENT_TURNS))
                   .applyInArrow(_walk, _NODES), "trie-shards")
    merged = stored(local.groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), "trie-nodes")
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(merged.join(children, "node", "left"), "trie-children")
    known = nodes.join(_below(nodes, paths), "node")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (known.join(parents, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_bytes"), local.select("node", F.explode("ends").alias("conv_id")))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node as text."""
    for batch in batches:
        ids, nodes = batch["conv_id"].to_pylist(), list(zip(batch["a"].to_pylist(), batch["b"].to_pylist()))
        cuts = [i for i in range(len(ids)) if i == 0 or nodes[i] != nodes[i - 1] or i % _IDS_IN_CHUNK == 0]
        chunks = [",".join(map(str, ids[i:j])) for i, j in zip(cuts, [*cuts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(cuts, pa.int64())) for c in ("a", "b", "conv_id")), pa.array(chunks, pa.string())],
                                         ["a", "b", "conv_id", "ids"])


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"a": a, "b": b, "ends_sha256": d} for a, b, d in done],
                                      pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))


def _key() -> Column:
    return F.struct("a", "b").alias("node")


def digest_ends(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the SHA-256 of its conversation ids in ascending
    order, joined by commas.

    The ids are sorted and turned into text over all tasks, however many one
    node has; only the hashing itself goes through them one after the other.
    """
    sorted_ids = ends.select("node.a", "node.b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    chunks = sorted_ids.mapInArrow(_join_ids, "a long, b long, conv_id long, ids string")
    return (chunks.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_hash_chunks, "a long, b long, ends_sha256 string").select(_key(), "ends_sha256"))


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``build_trie``, each with the hash of its end list."""
    nodes, ends = build_trie(turns, conversations)
    return nodes.join(digest_ends(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
