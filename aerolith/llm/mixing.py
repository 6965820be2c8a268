"""Mix the sources of a corpus to target weights without sorting it.

Every document gets a hash that is uniform over 36 bits. A source takes the
documents whose hash lies below its threshold. The threshold is found with
histograms: words are summed by source and by the hash's upper 12 bits, the
bucket in which the budget runs out is cut into 4,096 finer ones, and so on.
After three rounds a bucket holds about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.columns import space_word_count
from aerolith.session import stored

_BITS = 12
_ROUNDS = 3
_RANGE = 1 << _BITS * _ROUNDS


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the rows of ``sources`` (one per source) the weights of ``cycle``
    in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), F.pmod(place, F.lit(len(cycle)))))


def share_budget(sources: DataFrame, budget_ratio: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The budget is ``budget_ratio`` times all sizes, shared by weight. No
    target exceeds ``max_repeats`` times its source's size; what is cut off
    goes to the others by weight. In ascending order of limit over weight,
    the sources at their limit come first, and running sums give the level
    that the rest would share if all before them were at their limit. That
    level rises until the first source that doesn't reach its limit and falls
    afterwards, so the highest one holds.
    """
    limit = F.col("source_size") * float(max_repeats)
    fills = sources.withColumn("_fills_at", limit / F.col("weight"))
    earlier = Window.orderBy("_fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * budget_ratio - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = fills.withColumn("_level", left / heavy)
    target = F.least(limit, F.max("_level").over(everything) * F.col("weight"))
    return levelled.withColumn("target", target).drop("_fills_at", "_level")


def _thresholds(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``copies`` (whole copies that every document gives) and ``below``
    (documents with a smaller hash give one more) to ``sources``."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    bounds = (sources.withColumn("copies", copies.cast("long"))
              .withColumn("_left", F.col("target") - F.col("copies") * F.col("source_size"))
              .withColumn("_prefix", F.lit(0).cast("long")))
    for step in range(_ROUNDS):
        shift = _BITS * (_ROUNDS - 1 - step)
        here = stored(bounds, "mix-bounds")
        inside = F.shiftright("hash", shift + _BITS) == F.col("_prefix")
        sums = (sizes.join(here.select(F.col("source").alias("_source"), "_prefix"),
                           F.col("source").eqNullSafe(F.col("_source")) & inside)
                .groupBy("source", F.shiftright("hash", shift).alias("_bucket"))
                .agg(F.sum("size").alias("_sum")))
        so_far = F.sum("_sum").over(Window.partitionBy("source").orderBy("_bucket"))
        edge = (sums.withColumn("_end", so_far)
                .join(here.select(F.col("source").alias("_source"), "_left"), F.col("source").eqNullSafe(F.col("_source")))
                .where(F.col("_end") > F.col("_left"))
                .groupBy("_source")
                .agg(F.min(F.struct("_bucket", (F.col("_end") - F.col("_sum")).alias("before"), "_sum")).alias("_edge")))
        # No bucket goes beyond the budget when it equals the whole source: then the end of the range is the edge.
        bounds = (here.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
                  .withColumn("_prefix", F.coalesce("_edge._bucket", F.lit(_RANGE >> shift)))
                  .withColumn("_left", F.col("_left") - F.coalesce("_edge.before", F.lit(0)))
                  .withColumn("_last", F.coalesce("_edge._sum", F.lit(0))).drop("_edge"))
    nearer = (F.col("_left") * 2 > F.col("_last")).cast("long")
    return bounds.select("source", "source_size", "target", "copies", (F.col("_prefix") + nearer).alias("below"))


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _BITS * _ROUNDS)


def _with_copies(rows: DataFrame, draw: Column, found: DataFrame, max_repeats: int) -> DataFrame:
    """Add each row's source figures and ``copies``."""
    copies = F.least(F.col("_copies") + (draw < F.col("_below")).cast("long"), F.lit(max_repeats)).cast("int")
    named = found.select(F.col("source").alias("_source"), F.col("copies").alias("_copies"), F.col("below").alias("_below"), "source_size", "target")
    return (rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", copies)
            .drop("_source", "_copies", "_below"))


def _plan(docs: DataFrame, weights: Column | None, budget_ratio: float, max_repeats: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes with their hashes, and the sources' thresholds."""
    sizes = stored(docs.select("doc_id", "source", space_word_count(F.col("text")).alias("size"), _draw(seed).alias("hash")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = cycled_weights(sources) if weights is None else sources.withColumn("weight", weights.cast("double"))
    return sizes, stored(_thresholds(sizes, share_budget(sources, budget_ratio, max_repeats)), "mix-thresholds")


def mix_sources(docs: DataFrame, weights: Column | None = None, budget_ratio: float = 1.5,
                max_repeats: int = 2, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs doc_id, text and source; other columns are ignored.
    ``weights`` is a positive expression over ``source``; without it the
    sources weigh 5, 2, 1 and so on in turn. Returns one row per input row: doc_id,
    source, size (words), source_size, target, copies (0 to ``max_repeats``)
    and taken (size times copies).

    The choice depends on the seed, the id and the text alone, so reruns and
    lost executors change nothing, and rows repeated as a whole are taken
    together. A null source is a source of its own. Null or empty texts have
    size 0. An empty table gives an empty result.
    """
    sizes, found = _plan(docs, weights, budget_ratio, max_repeats, seed)
    return _with_copies(sizes, F.col("hash"), found, max_repeats).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, weights: Column | None = None, budget_ratio: float = 1.5,
                  max_repeats: int = 2, seed: int = 7) -> DataFrame:
    """The documents of the mix with all their columns, each as often as
    ``mix_sources`` takes it."""
    _, found = _plan(docs, weights, budget_ratio, max_repeats, seed)
    rows = _with_copies(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row")), _draw(seed), found, max_repeats)
    return rows.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
