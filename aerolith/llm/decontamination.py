"""Find and remove benchmark text in training documents.

The word windows of the benchmark form a hash set that is broadcast. Each
document's windows are hashed as they stream past and looked up in it; a hit
counts after its words have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.columns import NOT_WORD, char_class, plain_words
from aerolith.session import stored


def _fingerprint(words: str, start: str, length: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), F.col(start) + k) for k in range(length)])


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row per distinct window of (item_id, text): length, fingerprint,
    its words joined by spaces, and the items that hold it.

    An item with fewer than ``size`` words is one window; one without words
    or text has none.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words"))
    starts = (items.where(F.size("words") > 0)
              .withColumn("length", F.least(F.size("words"), F.lit(size)))
              .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))))
    by_length = F.coalesce(*[F.when(F.col("length") == n, _fingerprint("words", "start", n)) for n in range(1, size + 1)])
    return (starts.select("item_id", "length", by_length.alias("fingerprint"),
                          F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("window"))
            .groupBy("length", "fingerprint", "window").agg(F.collect_set("item_id").alias("items")))


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the sorted (start, length)."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, zero, lambda seen, s: F.struct(
        F.greatest(seen.end, s.start + s.length).alias("end"),
        (seen.n + F.greatest(F.lit(0), s.start + s.length - F.greatest(seen.end, s.start))).alias("n")), lambda x: x.n)


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                       windows_per_broadcast: int = 500_000) -> DataFrame:
    """Benchmark windows in each document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns one row per input row: doc_id, text_hash,
    n_words, n_hit (words inside any window found), items (sorted as strings)
    and spans (start and length in words).

    A benchmark of more than ``windows_per_broadcast`` windows is looked up
    part by part, so no broadcast grows with it. Null and empty texts have no
    words and no hits. Repeated rows come back repeated; rows that share an
    id but not the text stay apart.
    """
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    lengths = sorted((r.length, r.n) for r in windows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect())
    parts = max(1, -(-sum(n for _, n in lengths) // windows_per_broadcast))
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("words"))
    shortest = min((n for n, _ in lengths), default=size)
    # Start -1 stands for the document itself, so that those without a hit stay.
    probes = read.withColumn("start", F.explode(F.sequence(F.lit(-1), F.greatest(F.lit(-1), F.size("words") - shortest))))
    keys = F.array(*[F.struct(F.lit(n).alias("length"), _fingerprint("words", "start", n).alias("fingerprint"))
                     for n, _ in lengths or [(size, 0)]])
    probes = (probes.withColumn("key", F.explode(keys)).select("*", "key.*").drop("key") if len(lengths) > 1
              else probes.select("*", F.lit(shortest).alias("length"), _fingerprint("words", "start", shortest).alias("fingerprint")))
    same = F.array_join(F.slice("words", F.greatest(F.col("start"), F.lit(0)) + 1, F.col("length")), " ") == F.col("_window")
    found = None
    for part in range(parts):
        table = F.broadcast(windows.where(F.pmod("fingerprint", F.lit(parts)) == part).select(
            F.col("length").alias("_length"), F.col("fingerprint").alias("_fingerprint"),
            F.col("window").alias("_window"), "items"))
        hits = probes.join(table, (F.col("length") == F.col("_length")) & (F.col("fingerprint") == F.col("_fingerprint"))
                           & (F.col("start") >= 0) & same, "left")
        own = (F.col("start") < 0) & (F.col("length") == shortest) & F.lit(part == 0)
        hits = hits.where(own | F.col("items").isNotNull()).select(
            "doc_id", "text_hash", "items", own.cast("int").alias("own"), F.size("words").cast("long").alias("n_words"),
            F.when(F.col("items").isNotNull(), F.struct("start", "length")).alias("span"))
        found = hits if found is None else found.unionByName(hits)
    by_doc = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.sum("own").cast("int").alias("rows"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda i: i.cast("string"))).alias("items"))
    return (by_doc.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "text_hash", "n_words", _covered(F.col("spans")).alias("n_hit"), "items", "spans"))


def drop_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents without any benchmark window, all columns kept."""
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_anti")


def cut_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with the words of benchmark windows cut out of their
    texts, along with what separates each from the next word."""
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans").distinct()
    gap = "[" + char_class(NOT_WORD)[1:-1].replace("".join(f"\\x{c:02X}" for c in range(65, 91)), "") + "]+"
    parts, gaps = F.split("text", gap), F.regexp_extract_all("text", F.lit(gap), F.lit(0))
    shift = F.when(F.get(parts, F.lit(0)) == "", 1).otherwise(0)
    kept = F.transform(parts, lambda word, i: F.when(
        F.exists("spans", lambda s: (i - shift >= s.start) & (i - shift < s.start + s.length)), "")
        .otherwise(F.concat(word, F.coalesce(F.get(gaps, i), F.lit("")))))
    joined = docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    return joined.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))).select(docs.columns)
