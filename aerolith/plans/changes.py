"""Wiki change events (``change_feed``): relay, change log, rates and
watch-list counts.

Only ``message`` events whose data is a JSON object carry a change. Streaming
jobs run to the end of the available input into a fresh folder under the
work root and return the sink's contents; pass a processing-time
``trigger`` to the ``start_*`` helpers for a live deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.json import CHANGE_SCHEMA, decode_json, strip_keys
from aerolith.operators.aggregates import window_counts
from aerolith.session import run_folder, stored
from aerolith.sources.tables import read_table, stream_table
from aerolith.streaming import runner

# Bulky nested keys removed before relaying a change.
RELAY_DROP_KEYS = ["meta", "revision", "length"]


def decode_changes(events: DataFrame) -> DataFrame:
    """Decoded changes of ``message`` events whose data is a JSON object."""
    messages = events.where(F.col("event") == "message")
    decoded = decode_json(messages, CHANGE_SCHEMA, source="data", keep=["seq"], valid_col="parsed")
    return decoded.where("parsed").drop("parsed").withColumn("ts", F.timestamp_seconds("timestamp"))


def change_stream(spark: SparkSession, folder: str) -> DataFrame:
    return decode_changes(stream_table(spark, folder, "change_feed"))


def relay_query(spark: SparkSession, folder: str) -> DataFrame:
    events = stream_table(spark, folder, "change_feed").where(F.col("event") == "message")
    return events.select("seq", strip_keys("data", RELAY_DROP_KEYS).alias("change")).where(F.col("change").isNotNull())


def start_relay(sdf: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    """Write each micro-batch's cleaned changes as JSON lines (``out/lines``)
    and as a ``(seq, change)`` table (``out/table``), one folder per epoch, so
    a replayed epoch overwrites rather than duplicates."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.select("change").write.mode("overwrite").text(f"{out}/lines/epoch={epoch}")
        batch.write.mode("overwrite").parquet(f"{out}/table/epoch={epoch}")

    writer = sdf.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    query = writer.start()
    if trigger is None:
        query.awaitTermination()
    return query


def change_feed_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Relay change messages as clean JSON lines: invalid JSON skipped, bulky nested keys
    removed; restartable without loss or repeats."""
    run = run_folder(spark, "change_feed_clean")
    sdf = relay_query(spark, folder)
    start_relay(sdf, f"{run}/out", f"{run}/checkpoint")
    table = f"{run}/out/table"
    if not runner.path_exists(spark, table):
        return spark.createDataFrame([], sdf.schema)
    return spark.read.parquet(table).select("seq", "change")


# How often the live change log picks up new events.
CHANGE_LOG_REFRESH = "5 seconds"


def change_log_query(spark: SparkSession, folder: str) -> DataFrame:
    return change_stream(spark, folder).select("seq", "title", "user", "bot", "ts", "wiki")


def start_change_log(spark: SparkSession, folder: str, out: str, checkpoint: str,
                     trigger: str | None = CHANGE_LOG_REFRESH):
    """Keep the change log running: new rows are appended every ``trigger``."""
    return runner.start_append(change_log_query(spark, folder), out, checkpoint, trigger=trigger)


def change_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only log of title, user, bot flag, time and wiki, run over the
    available events (``start_change_log`` keeps it running live)."""
    sdf = change_log_query(spark, folder)
    run = run_folder(spark, "change_log_stream")
    start_change_log(spark, folder, f"{run}/out", f"{run}/checkpoint", trigger=None)
    return runner.read_or_empty(spark, f"{run}/out", sdf.schema)


def changes_per_wiki_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running number of changes per wiki, the whole table re-emitted on every trigger."""
    sdf = change_stream(spark, folder).groupBy("wiki").agg(F.count(F.lit(1)).alias("changes"))
    return runner.drain_complete(spark, "changes_per_wiki_stream", sdf)


def start_page_table(changes: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    """Keep the page table at ``out`` up to date: each micro-batch adds what
    its new changes say about their pages, in a folder of its own that a
    replay rewrites. ``read_page_table`` merges them."""
    once = F.coalesce(F.concat(F.lit("id "), "id"), F.concat(F.lit("seq "), "seq"))
    edits = changes.where("type IN ('edit', 'new') AND wiki IS NOT NULL AND title IS NOT NULL").select(
        "wiki", "title", F.struct("timestamp", "id", "seq", "ts", "user", F.col("length.new").alias("bytes")).alias("latest"),
        once.alias("change")).dropDuplicates(["change"])

    def write(batch: DataFrame, epoch: int) -> None:
        batch.groupBy("wiki", "title").agg(F.count(F.lit(1)).alias("edits"), F.max("latest").alias("latest")) \
            .write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    writer = edits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    query = (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()
    if trigger is None:
        query.awaitTermination()
    return query


def read_page_table(spark: SparkSession, out: str) -> DataFrame:
    """Edits, last edit, last editor and size of every page."""
    if not runner.path_exists(spark, out):
        return spark.createDataFrame([], "wiki string, title string, edits long, last_edited timestamp, last_user string, bytes long")
    return spark.read.parquet(out).groupBy("wiki", "title").agg(F.sum("edits").alias("edits"), F.max("latest").alias("latest")) \
        .select("wiki", "title", "edits", F.col("latest.ts").alias("last_edited"), F.col("latest.user").alias("last_user"), "latest.bytes")


def page_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every wiki page, maintained from the change stream."""
    run = run_folder(spark, "page_current_state")
    start_page_table(change_stream(spark, folder), f"{run}/pages", f"{run}/checkpoint")
    return read_page_table(spark, f"{run}/pages")


def wiki_users_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """How many different users changed each wiki per minute.

    The stream writes each user of a wiki and minute once, when first seen;
    the report counts those rows, so it is exact at any moment, and neither
    re-sent nor late events spoil it."""
    minute = F.timestamp_seconds(F.floor(F.col("timestamp") / 60) * 60).alias("minute")
    seen = change_stream(spark, folder).where("user IS NOT NULL AND timestamp IS NOT NULL") \
        .select("wiki", minute, "user").dropDuplicates()
    return runner.drain_append(spark, "wiki_users_per_minute", seen).groupBy("wiki", "minute") \
        .agg(F.count(F.lit(1)).alias("users"))


WIKI_USERS_PER_MINUTE_SQL = """
WITH e AS (SELECT json_extract_string(data, '$.wiki') AS wiki, json_extract_string(data, '$.user') AS who,
                  CAST(json_extract(data, '$.timestamp') AS BIGINT) AS ts
           FROM change_feed WHERE event = 'message' AND json_valid(data) AND json_type(data) = 'OBJECT')
SELECT wiki, make_timestamp(ts // 60 * 60000000) AS minute, count(DISTINCT who) AS users
FROM e WHERE who IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""


def frwiki_edit_rate(spark: SparkSession, folder: str, wiki: str = "frwiki", kind: str = "edit") -> DataFrame:
    """Edits to one wiki in 1-hour event-time windows starting every 5 minutes."""
    edits = change_stream(spark, folder).where((F.col("wiki") == wiki) & (F.col("type") == kind))
    sdf = window_counts(edits, "ts", "1 hour", "5 minutes", count_col="edits")
    return runner.drain_updates(spark, "frwiki_edit_rate", sdf, ["window_start"])


def watched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The watch list as distinct titles with surrounding white space removed."""
    pages = read_table(spark, folder, "watched_pages")
    return pages.select(F.regexp_replace("title", r"(?U)^\s+|\s+$", "").alias("title")).distinct()


def watchlist_change_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running number of changes to watched pages, and how many watched pages
    changed. The stream keeps one count per watched title; the final two
    numbers are read from that small table."""
    watch = stored(watched_titles(spark, folder), "watched-titles")
    per_title = change_stream(spark, folder).join(watch, "title", "left_semi") \
        .groupBy("title").agg(F.count(F.lit(1)).alias("changes"))
    table = runner.drain_complete(spark, "watchlist_change_count", per_title)
    return table.agg(F.coalesce(F.sum("changes"), F.lit(0)).cast("long").alias("changes"),
                     F.count(F.lit(1)).alias("pages"))


def bot_share_by_wiki_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per wiki and event hour: changes, bot changes and the bot share.
    Re-sent events share their JSON ``id`` and count once."""
    changes = decode_changes(read_table(spark, folder, "change_feed"))
    with_id = changes.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    unique = with_id.unionByName(changes.where(F.col("id").isNull()))
    # Truncate on epoch seconds so the hour is a UTC hour whatever the
    # session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    out = unique.groupBy("wiki", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("bot") == F.lit(True), 1)).alias("bot_changes"))
    return out.withColumn("bot_share", F.col("bot_changes") / F.col("changes"))


BOT_SHARE_BY_WIKI_HOUR_SQL = """
WITH m AS (
  SELECT try_cast(data AS JSON) AS j FROM change_feed
  WHERE event = 'message' AND json_valid(data) AND json_type(try_cast(data AS JSON)) = 'OBJECT'),
d AS (SELECT DISTINCT ON (json_extract(j, '$.id')) json_extract_string(j, '$.wiki') AS wiki,
             date_trunc('hour', to_timestamp(CAST(json_extract(j, '$.timestamp') AS BIGINT))) AS hour,
             json_extract(j, '$.bot') AS bot FROM m)
SELECT wiki, CAST(hour AS TIMESTAMP) AS hour, count(*) AS changes,
       count(*) FILTER (WHERE CAST(bot AS VARCHAR) = 'true') AS bot_changes,
       count(*) FILTER (WHERE CAST(bot AS VARCHAR) = 'true') / count(*) AS bot_share
FROM d GROUP BY wiki, hour
"""


def change_edit_bursts(spark: SparkSession, folder: str, size_minutes: int = 5, history_minutes: int = 60,
                       factor: float = 3.0, min_edits: int = 5) -> DataFrame:
    """Per wiki, the ``size_minutes`` event-time windows whose edits (re-sent
    events once) number at least ``min_edits`` and exceed ``factor`` times
    the average per window over the preceding ``history_minutes``; windows
    without edits count as zero in that average.

    Edits are first counted per wiki and window, so the ordered range frame
    runs over one row per non-empty window, bounded by the time span rather
    than by the number of edits.
    """
    changes = decode_changes(read_table(spark, folder, "change_feed")).where(F.col("type") == "edit")
    unique = changes.where(F.col("id").isNotNull()).dropDuplicates(["id"]).unionByName(
        changes.where(F.col("id").isNull()))
    size = size_minutes * 60
    start = F.floor(F.unix_seconds("ts") / size) * size
    counts = unique.groupBy("wiki", start.alias("_start")).agg(F.count(F.lit(1)).alias("edits"))
    w = Window.partitionBy("wiki").orderBy("_start").rangeBetween(-history_minutes * 60, -1)
    windows = history_minutes // size_minutes
    scored = counts.withColumn("baseline", F.coalesce(F.sum("edits").over(w), F.lit(0)) / F.lit(float(windows)))
    bursts = scored.where((F.col("edits") >= min_edits) & (F.col("edits") > F.col("baseline") * factor))
    return bursts.select("wiki", F.timestamp_seconds("_start").alias("window_start"),
                         F.timestamp_seconds(F.col("_start") + size).alias("window_end"), "edits", "baseline")


CHANGE_EDIT_BURSTS_SQL = """
WITH m AS (
  SELECT try_cast(data AS JSON) AS j FROM change_feed
  WHERE event = 'message' AND json_valid(data) AND json_type(try_cast(data AS JSON)) = 'OBJECT'),
e AS (SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS id, json_extract_string(j, '$.wiki') AS wiki,
             json_extract_string(j, '$.type') AS type, CAST(json_extract(j, '$.timestamp') AS BIGINT) AS t FROM m),
u AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM e WHERE type = 'edit' AND id IS NOT NULL)
      UNION ALL SELECT * FROM e WHERE type = 'edit' AND id IS NULL),
c AS (SELECT wiki, t // 300 * 300 AS start, count(*) AS edits FROM u GROUP BY wiki, t // 300 * 300),
b AS (SELECT *, coalesce(sum(edits) OVER (PARTITION BY wiki ORDER BY start
                                         RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING), 0) / 12.0 AS baseline
      FROM c)
SELECT wiki, CAST(to_timestamp(start) AS TIMESTAMP) AS window_start,
       CAST(to_timestamp(start + 300) AS TIMESTAMP) AS window_end, edits, CAST(baseline AS DOUBLE) AS baseline
FROM b WHERE edits >= 5 AND edits > 3 * baseline
"""
