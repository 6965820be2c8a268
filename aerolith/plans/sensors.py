"""Wearable sensor feeds: accelerometer (``motion_feed``) and heart-rate
(``pulse_feed``) JSON-line streams, and the ``wearers`` user list.

Feeds are read as file streams in arrival order. Each streaming job runs its
query to the end of the available input into a fresh folder under the work
root (with its own checkpoint) and returns the sink's contents; the same
query with a processing-time trigger serves live data. ``ingest_*`` and the
``*_query`` builders are the reusable pieces.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.columns import epoch_nanos_to_timestamp
from aerolith.functions.json import MOTION_SCHEMA, PULSE_SCHEMA, all_missing, all_present, decode_json
from aerolith.operators.aggregates import cube_means, window_counts
from aerolith.operators.joins import join_all_pairs, join_latest
from aerolith.session import run_folder, stored
from aerolith.sources.tables import read_table, stream_table
from aerolith.streaming import runner
from aerolith.streaming.sequences import sequence_alerts

MOTION_FIELDS = [f.name for f in MOTION_SCHEMA.fields]
PULSE_FIELDS = [f.name for f in PULSE_SCHEMA.fields]
# Fields that are all NULL in an empty accelerometer record.
ERROR_FIELDS = ["Device", "Index", "Model", "User", "gt"]


# --- decoding and cleaning (batch or stream) ---------------------------------------

def decode_motion(lines: DataFrame) -> DataFrame:
    return decode_json(lines, MOTION_SCHEMA, keep=["line_no"], valid_col=None)


def decode_pulse(lines: DataFrame) -> DataFrame:
    return decode_json(lines, PULSE_SCHEMA, keep=["line_no"], valid_col=None)


def clean_motion(decoded: DataFrame) -> DataFrame:
    """Complete accelerometer records with their event time."""
    return decoded.where(all_present(MOTION_FIELDS)).withColumn(
        "event_time", epoch_nanos_to_timestamp("Creation_Time"))


def clean_pulse(decoded: DataFrame) -> DataFrame:
    return decoded.where(all_present(PULSE_FIELDS)).withColumn(
        "event_time", epoch_nanos_to_timestamp("Creation_Time"))


def motion_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 64) -> DataFrame:
    return clean_motion(decode_motion(stream_table(spark, folder, "motion_feed", files_per_trigger)))


def pulse_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 64) -> DataFrame:
    return clean_pulse(decode_pulse(stream_table(spark, folder, "pulse_feed", files_per_trigger)))


def motion_batch(spark: SparkSession, folder: str) -> DataFrame:
    return clean_motion(decode_motion(read_table(spark, folder, "motion_feed")))


def pulse_batch(spark: SparkSession, folder: str) -> DataFrame:
    return clean_pulse(decode_pulse(read_table(spark, folder, "pulse_feed")))


def pulse_activity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean heart-rate reading with what its wearer was doing: the
    activity of the latest accelerometer record that is not after it."""
    labelled = join_latest(pulse_batch(spark, folder), motion_batch(spark, folder), ["User"], "event_time",
                           ["line_no", "gt"], "doing")
    return labelled.select("line_no", "User", "bpm", F.col("event_time").alias("pulse_time"),
                           F.col("doing.gt").alias("activity"), F.col("doing.event_time").alias("activity_time"))


# --- wearer dimension ------------------------------------------------------------------

def _trim_ws(c: str):
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")


def wearer_dimension(raw: DataFrame) -> DataFrame:
    """One row per ``user_code`` with names trimmed of surrounding white space.

    Repeated codes keep the smallest ``(first_name, last_name, birth_year)``
    by code point, NULLs last; a partial ``min`` per task then per code
    keeps the plan a plain aggregate even when one code repeats a lot.
    """
    t = raw.select("user_code", _trim_ws("first_name").alias("first_name"),
                   _trim_ws("last_name").alias("last_name"), "birth_year")
    best = F.min(F.struct(F.col("first_name").isNull(), "first_name", F.col("last_name").isNull(), "last_name",
                          F.col("birth_year").isNull(), "birth_year")).alias("_b")
    return t.groupBy("user_code").agg(best).select(
        "user_code", "_b.first_name", "_b.last_name", "_b.birth_year")


def read_wearer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-separated user list (with a header) as exported."""
    schema = T.StructType([T.StructField("user_code", T.StringType()), T.StructField("first_name", T.StringType()),
                           T.StructField("last_name", T.StringType()), T.StructField("birth_year", T.IntegerType())])
    return spark.read.csv(path, sep=";", header=True, schema=schema, encoding="UTF-8",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def load_wearer_dimension(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Read the semicolon user list (with a header), build the wearer
    dimension and write it as a Parquet table at ``out``."""
    wearer_dimension(read_wearer_csv(spark, csv_path)).write.parquet(out)
    return spark.read.parquet(out)


def wearer_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wearer dimension and write it as a table."""
    out = run_folder(spark, "wearer_dimension")
    wearer_dimension(read_table(spark, folder, "wearers")).write.parquet(out)
    return spark.read.parquet(out)


def _dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The wearer dimension, stored once: a stream-static join re-evaluates
    its static side in every micro-batch, so it should read a table rather
    than repeat the de-duplication. Spark broadcasts it if its real size
    allows, and shuffles both sides otherwise."""
    return stored(wearer_dimension(read_table(spark, folder, "wearers")), "wearers")


# --- clean ingestion ---------------------------------------------------------------------

def ingest_motion(spark: SparkSession, folder: str, out: str, checkpoint: str, trigger: str | None = None):
    """Append clean accelerometer records to ``out``; restartable from ``checkpoint``."""
    return runner.start_append(motion_stream(spark, folder), out, checkpoint, trigger=trigger)


def ingest_pulse(spark: SparkSession, folder: str, out: str, checkpoint: str, trigger: str | None = None):
    return runner.start_append(pulse_stream(spark, folder), out, checkpoint, trigger=trigger)


def motion_stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the accelerometer line stream, keep complete records, add event time and
    append them to files (restartable from the checkpoint)."""
    return runner.drain_append(spark, "motion_stream_clean", motion_stream(spark, folder))


def pulse_stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the heart-rate line stream, keep complete records, add event time and append
    them to files."""
    return runner.drain_append(spark, "pulse_stream_clean", pulse_stream(spark, folder))


# --- counts ---------------------------------------------------------------------------------

def error_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of empty and good records, before and after cleaning."""
    decoded = decode_motion(stream_table(spark, folder, "motion_feed"))
    # Each line is parsed once and counted under "raw", and also under
    # "clean" when the cleaning step would keep it.
    error = all_missing(ERROR_FIELDS)
    stages = F.array(F.struct(F.lit("raw").alias("stage"), error.alias("error")),
                     F.when(all_present(MOTION_FIELDS), F.struct(F.lit("clean").alias("stage"), error.alias("error"))))
    tagged = decoded.select(F.explode(F.filter(stages, lambda x: x.isNotNull())).alias("t"))
    return tagged.groupBy("t.stage", "t.error").agg(F.count(F.lit(1)).alias("records"))


def motion_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of empty and good accelerometer records before (raw) and after
    (clean) cleaning."""
    return runner.drain_complete(spark, "motion_error_counts", error_counts_query(spark, folder))


def activity_counts_query(spark: SparkSession, folder: str, files_per_trigger: int | None = 64) -> DataFrame:
    return motion_stream(spark, folder, files_per_trigger).groupBy("gt").agg(F.count(F.lit(1)).alias("records"))


def activity_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-activity counts, the whole table re-emitted on every trigger."""
    return runner.drain_complete(spark, "activity_counts_stream", activity_counts_query(spark, folder))


def activity_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-activity counts, emitting only changed activities per trigger."""
    return runner.drain_updates(spark, "activity_count_updates", activity_counts_query(spark, folder), ["gt"])


def stairs_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean accelerometer records whose activity contains 'stairs', with their axes."""
    sdf = motion_stream(spark, folder).where(F.col("gt").contains("stairs")) \
        .select("line_no", "User", "gt", "x", "y", "z")
    return runner.drain_append(spark, "stairs_readings", sdf)


def activity_model_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Mean x, y, z for every combination of activity and device model with subtotals and a
    grand total (``level`` is the grouping id)."""
    sdf = cube_means(motion_stream(spark, folder), ["gt", "Model"], ["x", "y", "z"])
    return runner.drain_complete(spark, "activity_model_cube", sdf).select(
        "gt", "Model", "level", "records", "mean_x", "mean_y", "mean_z")


def motion_tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean accelerometer records per 5-second event-time window, late records included."""
    sdf = window_counts(motion_stream(spark, folder), "event_time", "5 seconds")
    return runner.drain_updates(spark, "motion_tumbling_counts", sdf, ["window_start"])


def motion_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean accelerometer records per 10-second event-time window starting every 5
    seconds, late records included."""
    sdf = window_counts(motion_stream(spark, folder), "event_time", "10 seconds", "5 seconds")
    return runner.drain_updates(spark, "motion_sliding_counts", sdf, ["window_start"])


def late_window_counts(spark: SparkSession, folder: str, delay: str = "10 minutes", size: str = "5 minutes") -> DataFrame:
    """Windowed counts whose state is bounded by the watermark delay; each
    window is appended once, when the watermark passes its end."""
    sdf = window_counts(motion_stream(spark, folder).withWatermark("event_time", delay), "event_time", size)
    return runner.drain_append(spark, "late_window_counts", sdf)


def readings_union(spark: SparkSession, folder: str) -> DataFrame:
    """Clean accelerometer and heart-rate records appended into one table, columns matched
    by name."""
    motion = motion_stream(spark, folder).select(
        F.lit("motion").alias("source"), "line_no", "User", "event_time", "gt", "x", "y", "z")
    pulse = pulse_stream(spark, folder).select(
        F.lit("pulse").alias("source"), "line_no", "User", "event_time", "bpm")
    both = motion.unionByName(pulse, allowMissingColumns=True)
    sdf = both.select("source", "line_no", "User", "event_time", "gt", "x", "y", "z", "bpm")
    return runner.drain_append(spark, "readings_union", sdf)


# --- joins with the wearer dimension --------------------------------------------------------

def enriched_query(spark: SparkSession, folder: str) -> DataFrame:
    dim = _dimension(spark, folder)
    return motion_stream(spark, folder).join(dim, F.col("User") == F.col("user_code"))


def stream_enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean accelerometer records joined to their wearer's name as they stream in; unknown
    users are dropped."""
    sdf = enriched_query(spark, folder).select(
        "line_no", "User", "first_name", "last_name", "gt", "x", "y", "z", "event_time")
    return runner.drain_append(spark, "stream_enrich_readings", sdf)


def wearer_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Join first, then count per wearer; the table is rewritten per trigger."""
    sdf = enriched_query(spark, folder).groupBy("user_code", "first_name", "last_name") \
        .agg(F.count(F.lit(1)).alias("readings"))
    return runner.drain_complete(spark, "wearer_reading_counts", sdf)


def reading_counts_then_names(spark: SparkSession, folder: str) -> DataFrame:
    """Count per user first, then attach names; equal to joining first
    because the dimension has one row per code."""
    counts = motion_stream(spark, folder).groupBy("User").agg(F.count(F.lit(1)).alias("readings"))
    sdf = counts.join(_dimension(spark, folder), F.col("User") == F.col("user_code")) \
        .select("user_code", "first_name", "last_name", "readings")
    return runner.drain_complete(spark, "reading_counts_then_names", sdf)


def wearer_readings_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched records written as one wide table."""
    sdf = enriched_query(spark, folder).select(
        "line_no", "User", "first_name", "last_name", "birth_year", "gt", "x", "y", "z", "event_time")
    return runner.drain_append(spark, "wearer_readings_wide", sdf)


def _paired_streams(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    motion = motion_stream(spark, folder).select(
        F.col("line_no").alias("motion_line_no"), "User", "gt", "x", "y", "z", F.col("event_time").alias("motion_time"))
    pulse = pulse_stream(spark, folder).select(
        F.col("line_no").alias("pulse_line_no"), "User", "bpm", F.col("event_time").alias("pulse_time"))
    return motion, pulse


_PAIR_COLUMNS = ["motion_line_no", "pulse_line_no", "User", "gt", "x", "y", "z", "motion_time", "bpm", "pulse_time"]


def pairs_query(spark: SparkSession, folder: str, within: str | None = None) -> DataFrame:
    """Every accelerometer record paired with every heart-rate record of the
    same user. Without ``within`` both sides keep all records in state; with
    it, watermarks on both sides bound the state to that time range."""
    motion, pulse = _paired_streams(spark, folder)
    pulse = pulse.withColumnRenamed("User", "pulse_User")
    cond = F.col("User") == F.col("pulse_User")
    if within:
        motion = motion.withWatermark("motion_time", within)
        pulse = pulse.withWatermark("pulse_time", within)
        cond = cond & F.expr(f"pulse_time BETWEEN motion_time - INTERVAL {within} AND motion_time + INTERVAL {within}")
    return motion.join(pulse, cond).select(*_PAIR_COLUMNS)


def motion_pulse_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean accelerometer record paired with every clean heart-rate record of the
    same wearer across the two streams.

    Both streams are kept in files, and the pairs are formed when the result
    is read: there are far more pairs than records, and a join state or a sink
    would have to store them. ``pairs_query`` forms them as records arrive."""
    motion, pulse = (runner.drain_append(spark, "motion_pulse_pairs", side) for side in _paired_streams(spark, folder))
    return join_all_pairs(motion, pulse, "User", "motion_line_no", "pulse_line_no").select(*_PAIR_COLUMNS)


# --- per-wearer state ----------------------------------------------------------------------

def running_median_query(spark: SparkSession, folder: str, files_per_trigger: int | None = 64) -> DataFrame:
    """Exact per-user median heart rate. The aggregate keeps a count per
    distinct rate in each user's state, bounded by the 60-200 rate range."""
    return pulse_stream(spark, folder, files_per_trigger).groupBy("User").agg(
        F.count(F.lit(1)).alias("readings"), F.percentile(F.col("bpm").cast("double"), 0.5).alias("median_bpm"))


def pulse_running_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per wearer, reading count and exact median heart rate, updated as readings arrive."""
    return runner.drain_updates(spark, "pulse_running_median", running_median_query(spark, folder), ["User"])


# Bands of heart rate (bpm div 20) whose succession raises an alert.
ALERT_PATTERN = [5, 6, 3]


def alert_query(pulses: DataFrame, delay: str = "1 hour") -> DataFrame:
    bands = pulses.select("User", "event_time", "line_no", F.floor(F.col("bpm") / 20).cast("int").alias("band"))
    return sequence_alerts(bands, "User", "event_time", "line_no", "band", ALERT_PATTERN, delay)


_MARKER_SCHEMA = T.StructType([
    T.StructField("User", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("line_no", T.LongType()), T.StructField("band", T.IntegerType()),
])


def pulse_sequence_alerts(spark: SparkSession, folder: str, delay: str = "1 hour") -> DataFrame:
    """Band-pattern alerts in event-time order.

    The feed is drained first. Then a far-future marker is added and the
    query resumes from its checkpoint, so the watermark passes every record
    still buffered and the last alerts are released."""
    run = run_folder(spark, "pulse_sequence_alerts")
    markers = f"{run}/markers"
    marker = spark.createDataFrame([(None, datetime.datetime(2200, 1, 1), None, None)], _MARKER_SCHEMA)
    marker.limit(0).write.parquet(markers)
    for closing in (False, True):
        if closing:
            marker.write.mode("append").parquet(markers)
        pulses = pulse_stream(spark, folder).select(
            "User", "event_time", "line_no", F.floor(F.col("bpm") / 20).cast("int").alias("band"))
        end = spark.readStream.schema(_MARKER_SCHEMA).parquet(markers)
        sdf = sequence_alerts(pulses.unionByName(end), "User", "event_time", "line_no", "band", ALERT_PATTERN, delay)
        runner.start_append(sdf, f"{run}/out", f"{run}/checkpoint")
    return runner.read_or_empty(spark, f"{run}/out", sdf.schema)


# --- batch profile ---------------------------------------------------------------------------

def wearer_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per wearer: accelerometer readings, distinct and most frequent
    activity, heart-rate readings and mean rate."""
    motion = motion_batch(spark, folder)
    per_activity = motion.groupBy("User", "gt").agg(F.count(F.lit(1)).alias("c"))
    # Activities per user are few, so this window is small per user.
    w = Window.partitionBy("User").orderBy(F.col("c").desc(), F.col("gt"))
    top = per_activity.withColumn("_r", F.row_number().over(w))
    m = top.groupBy("User").agg(
        F.sum("c").alias("motion_readings"), F.count(F.lit(1)).alias("activities"),
        F.max(F.when(F.col("_r") == 1, F.col("gt"))).alias("top_activity"))
    p = pulse_batch(spark, folder).groupBy("User").agg(
        F.count(F.lit(1)).alias("pulse_readings"), F.avg("bpm").alias("mean_bpm"))
    both = m.join(p, "User", "full_outer")
    dim = _dimension(spark, folder).select("user_code")
    out = both.join(dim, F.col("User") == F.col("user_code"))
    return out.select("user_code",
                      F.coalesce("motion_readings", F.lit(0)).cast("long").alias("motion_readings"),
                      F.coalesce("activities", F.lit(0)).cast("long").alias("activities"), "top_activity",
                      F.coalesce("pulse_readings", F.lit(0)).cast("long").alias("pulse_readings"), "mean_bpm")


def sessions_from_events(events: DataFrame, key: str, time_col: str, gap_minutes: int = 5) -> DataFrame:
    """Sessions of events per ``key``: a gap longer than ``gap_minutes``
    between consecutive events starts a new session.

    Events are first reduced to one row per key and minute (count, first and
    last time): events inside one minute are never split by a longer gap, so
    sessions can be cut between minute buckets exactly. The ordered window
    then runs over at most one row per key and minute, however many events a
    busy key has.
    """
    minute = F.timestamp_seconds(F.floor(F.unix_seconds(time_col) / 60) * 60)
    buckets = events.groupBy(key, minute.alias("_minute")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    w = Window.partitionBy(key).orderBy("_minute")
    gap = F.col("_first").cast("double") - F.lag(F.col("_last").cast("double")).over(w)
    starts = buckets.withColumn("_new", F.when(gap.isNull() | (gap > gap_minutes * 60), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").alias("records")).drop("_session")


def wearer_activity_sessions(spark: SparkSession, folder: str, gap_minutes: int = 5) -> DataFrame:
    """Per wearer, sessions of clean accelerometer records separated by more
    than ``gap_minutes`` of silence: first and last event time and records."""
    motion = motion_batch(spark, folder).select("User", "event_time")
    return sessions_from_events(motion, "User", "event_time", gap_minutes).select(
        "User", "session_start", "session_end", F.col("records").cast("long").alias("records"))


def session_stream_query(spark: SparkSession, folder: str, gap_minutes: int = 5,
                         delay: str = "30 minutes") -> DataFrame:
    """Per-wearer activity sessions maintained on the accelerometer stream.

    Spark's session windows close a session after ``gap_minutes`` without a
    record; with the watermark ``delay`` each session is emitted once, when
    the watermark has passed its end, and its state is then dropped. The
    session end is the last record's time (the window end minus the gap).
    """
    motion = motion_stream(spark, folder).withWatermark("event_time", delay)
    sessions = motion.groupBy("User", F.session_window("event_time", f"{gap_minutes} minutes").alias("s")) \
        .agg(F.count(F.lit(1)).alias("records"))
    end = F.col("s.end") - F.expr(f"INTERVAL {gap_minutes} MINUTES")
    return sessions.select("User", F.col("s.start").alias("session_start"), end.alias("session_end"), "records")


def wearer_session_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions emitted by the streaming query as they close (the
    most recent sessions, still open when the input ends, are not emitted)."""
    return runner.drain_append(spark, "wearer_session_stream", session_stream_query(spark, folder))
