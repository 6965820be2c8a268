"""Find secrets in versioned texts, scanning every distinct content once.

Texts are addressed by their SHA-256, as in a version store: a thousand
copies or revisions that return to an earlier state are one blob. A ledger
records which versions of which rules have seen a blob, so a later run scans
new blobs with all rules and old blobs with new rules only. The findings are
then joined back to every path that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.session import run_folder, stored

# Kind: version, pattern, group that must have a least length, that length. Raise a version when its pattern changes.
RULES = {
    "assign": (1, r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (1, r"[0-9a-f]{24,}", 0, 24),
    "private_key": (1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    "code_host": (1, r"gh[opsu]_[A-Za-z0-9]{36,}", 0, 0),
    "chat_bot": (1, r"xox[abpr]-[A-Za-z0-9-]{10,}", 0, 0),
    "signed_claims": (1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 0),
}
RULE_VERSIONS = [f"{kind}@{version}" for kind, (version, *_) in RULES.items()]
# So few unseen blobs (3 MB with their rules) go to every task, and no text is moved for them.
FEW_BLOBS = 10_000

_SPANS = "array<struct<start:long,rank:int,kind:string,end:long>>"
_LEDGER = f"blob binary, rules array<string>, spans {_SPANS}"
_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))


def find_secrets(text: str, rules: list[str]) -> list[dict]:
    """Spans of the given rule versions, in code points, by start."""
    found = []
    for rank, (kind, (version, pattern, group, least)) in enumerate(RULES.items()):
        if f"{kind}@{version}" in rules:
            found += [{"start": m.start(), "rank": rank, "kind": kind, "end": m.end()}
                      for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s["start"], s["rank"]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [find_secrets(text.as_py(), rules) for text, rules in zip(batch["text"], batch["rules"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(spans, _SPANS_ARROW)], ["blob", "rules", "spans"])


def scan_versions(versions: DataFrame, key: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every row of ``versions`` (``key``, text).

    ``ledger`` is a folder of earlier scans that this run extends; without
    it, the run starts a new one. Returns one row per input row: the key,
    blob, and spans (start, rank, kind, end) of the current rules. Null texts count as empty, and
    rows with a null key are kept. A row repeated with its key is scanned as
    often. An interrupted run may leave a blob in the ledger twice, which
    changes no result.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    paths = stored(versions.select(key, blob.alias("blob")), "blob-paths")
    all_rules = F.array(*map(F.lit, RULE_VERSIONS))
    unseen = paths.groupBy("blob").agg(F.min(key).alias("_key"))
    ledger = ledger or run_folder(spark, "blob-ledger")
    # Appending nothing creates a new ledger and leaves an old one as it is.
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    seen = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("_seen"))
    unseen = unseen.join(seen, "blob", "left").withColumn(
        "rules", F.array_except(all_rules, F.coalesce("_seen", F.array().cast("array<string>"))))
    unseen = stored(unseen.where(F.size("rules") > 0).select(F.col("blob").alias("_blob"), "_key", "rules"), "blobs-unseen")
    # With many, the small side is hashed, so the texts are moved but not sorted.
    wanted = F.broadcast(unseen) if unseen.limit(FEW_BLOBS + 1).count() <= FEW_BLOBS else unseen.hint("shuffle_hash")
    texts = versions.select(F.col(key), text.alias("text")).join(
        wanted, F.col(key).eqNullSafe(F.col("_key")) & (blob == F.col("_blob")))
    texts.select(F.col("_blob").alias("blob"), "rules", "text").mapInArrow(
        _scan, _LEDGER).write.mode("append").parquet(ledger)
    # A scan's spans count as long as their rule still has the version that found them.
    current = F.filter("rules", lambda r: r.isin(RULE_VERSIONS))
    valid = F.filter("spans", lambda s: F.exists(current, lambda r: r.startswith(F.concat(s.kind, F.lit("@")))))
    found = (spark.read.schema(_LEDGER).parquet(ledger).withColumn("spans", valid).where(F.size("spans") > 0).groupBy("blob")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans")))
    return paths.join(stored(found, "blob-findings"), "blob", "left").select(
        key, "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))
