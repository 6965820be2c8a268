"""Flight segment analytics.

Each job takes ``(spark, folder)``, where ``folder`` holds the
``flight_segments`` table, and returns a DataFrame. The export repeats some
rows as identical copies, so jobs that count segments first keep one row
per ``segment_id``. Constants ending in ``_SQL`` state the same results in
plain SQL over a view named ``flight_segments``; tests compare the two.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.columns import date_from_parts, relative_gap, safe_ratio
from aerolith.operators import aggregates as agg
from aerolith.operators import ordering, quantiles, rolling, sampling, stats
from aerolith.session import run_folder, stored, work_root
from aerolith.sources.tables import FLIGHT_MEASURES, FLIGHT_SEGMENT_SCHEMA, read_table, table_path
from aerolith.sources import catalog
from aerolith.versions import new_version, newest_version, path_exists, write_marked

SEGMENTS = "flight_segments"
ORDER = ["year", "month", "day", "segment_id"]
REGRESSORS = ["seats", "passengers", "freight", "mail", "distance"]
COEFFICIENTS = ["b_seats", "b_passengers", "b_freight", "b_mail", "b_distance"]


def segments(spark: SparkSession, folder: str, columns: list[str] | None = None,
             where=None) -> DataFrame:
    """One row per ``segment_id`` with the chosen columns, optionally
    filtered first (copies are identical, so filtering before or after
    de-duplication gives the same rows, and before reads less)."""
    df = read_table(spark, folder, SEGMENTS)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select("segment_id", *[c for c in columns if c != "segment_id"])
    return agg.drop_copies(df)


# --- loading -----------------------------------------------------------------

def flight_segment_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the raw export with its declared schema, add ``flight_date``, and
    write it partitioned by year and month; rows with an impossible date or
    a missing key go to a quarantine table with the reason.

    ``store`` is the folder of the table (one below the work folder if not
    given). Each run replaces the whole table there: ``loaded_segments`` reads
    the last complete load, also while a new one is written.
    """
    store = store or f"{work_root(spark)}/aerolith/flight_segments"
    last = newest_version(spark, store, "quarantine")
    version = new_version(store, last[0] + 1 if last else 0)
    return load_segments(spark, table_path(folder, SEGMENTS), f"{version}/table", f"{version}/quarantine")


def loaded_segments(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame] | None:
    """Table and quarantine of the last complete load in ``store``."""
    last = newest_version(spark, store, "quarantine")
    return last and (_loaded(spark, f"{last[1]}/table"), spark.read.parquet(f"{last[1]}/quarantine"))


def load_segments(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Load ``source`` into the new folders ``table`` and ``quarantine``."""
    raw = spark.read.schema(FLIGHT_SEGMENT_SCHEMA).parquet(source)
    dated = raw.withColumn("flight_date", date_from_parts("year", "month", "day"))
    reason = (F.when(F.col("segment_id").isNull(), "missing segment_id")
              .when(F.col("carrier").isNull(), "missing carrier")
              .when(F.col("origin").isNull(), "missing origin")
              .when(F.col("dest").isNull(), "missing dest")
              .when(F.col("flight_date").isNull(), "invalid date"))
    tagged = dated.withColumn("_reason", reason)
    # Rebalancing gives each month files of a useful size, however many tasks read the source.
    write_marked(tagged.where(F.col("_reason").isNull()).drop("_reason").hint("rebalance", "year", "month"), table, ("year", "month"))
    write_marked(tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"), quarantine)
    return _loaded(spark, table)


def _loaded(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType([*FLIGHT_SEGMENT_SCHEMA.fields, T.StructField("flight_date", T.DateType())])
    return spark.read.schema(schema).parquet(table).select(schema.names)


FLIGHT_SEGMENT_LOAD_SQL = """
SELECT *, CAST(make_date(year, month, day) AS DATE) AS flight_date FROM flight_segments
WHERE segment_id IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND year IS NOT NULL AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 28
"""


def flight_incremental_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load segments by the month in which they arrived, and show how each
    batch changes the totals of the months flown. ``store`` is the folder of
    earlier loads that this one goes on from; without it a new one begins."""
    store = store or run_folder(spark, "flight_incremental_load")
    add_arrivals(spark, read_table(spark, folder, SEGMENTS), store)
    return spark.read.parquet(f"{store}/totals").select("year", "month", "batch", "new_flights", "flights", "passengers")


def add_arrivals(spark: SparkSession, arrivals: DataFrame, store: str) -> None:
    """Add the batches of ``arrivals`` that are later than all in ``store``.

    A batch is a calendar month of ``loaded_at`` and should be complete. The
    segments are written first and count only once the totals name their
    folder, so an interrupted load is simply repeated. Earlier segments are
    not read again: new totals start from the stored ones.
    """
    batch = F.trunc("loaded_at", "month")
    new = arrivals.withColumn("batch", batch)
    totals = f"{store}/totals"
    earlier = spark.read.parquet(totals) if path_exists(spark, totals) else None
    if earlier is not None:
        last = earlier.agg(F.max("batch")).head()[0]
        new = new if last is None else new.where(F.col("batch") > F.lit(last))
    part = run_folder(spark, "part").rsplit("/", 1)[1]
    agg.drop_copies(new).write.parquet(f"{store}/segments/{part}")
    by_batch = spark.read.schema(new.schema).parquet(f"{store}/segments/{part}").groupBy("year", "month", "batch").agg(
        F.count(F.lit(1)).alias("new_flights"), F.coalesce(F.sum("passengers"), F.lit(0.0)).alias("brought"))
    if earlier is None:
        by_batch = by_batch.withColumn("base", F.lit(None).cast("struct<flights:bigint,passengers:double>"))
    else:
        base = earlier.groupBy("year", "month").agg(F.max_by(F.struct("flights", "passengers"), "batch").alias("base"))
        by_batch = by_batch.join(base, ["year", "month"], "left")
    # One row per month flown and batch: bounded by the calendar.
    so_far = Window.partitionBy("year", "month").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    by_batch.select(
        "year", "month", "batch", "new_flights",
        (F.coalesce("base.flights", F.lit(0)) + F.sum("new_flights").over(so_far)).alias("flights"),
        (F.coalesce("base.passengers", F.lit(0.0)) + F.sum("brought").over(so_far)).alias("passengers"),
        F.lit(part).alias("part")).write.mode("append").parquet(totals)


FLIGHT_INCREMENTAL_LOAD_SQL = """
WITH s AS (SELECT DISTINCT segment_id, year, month, passengers, CAST(date_trunc('month', loaded_at) AS DATE) AS batch FROM flight_segments),
b AS (SELECT year, month, batch, count(*) AS new_flights, coalesce(sum(passengers), 0) AS p FROM s GROUP BY year, month, batch)
SELECT year, month, batch, new_flights, CAST(sum(new_flights) OVER w AS BIGINT) AS flights, sum(p) OVER w AS passengers
FROM b WINDOW w AS (PARTITION BY year, month ORDER BY batch)
"""

IMPORT_COLUMNS = ["year", "month", "day", "carrier", "passengers", "seats", "freight", "mail",
                  "distance", "payload"]


def flight_db_import(spark: SparkSession, folder: str, n: int = 15000) -> DataFrame:
    """The first ``n`` rows of the catalogued ``flights`` table, chosen columns only."""
    catalog.register_view(spark, read_table(spark, folder, SEGMENTS), "flights")
    return catalog.import_rows(spark, "flights", IMPORT_COLUMNS, n)


# --- counts and sums -----------------------------------------------------------

def monthly_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct segments per (year, month); only the small result leaves the aggregate."""
    df = read_table(spark, folder, SEGMENTS).select("year", "month", "segment_id")
    # Copies share year and month, so de-duplicating inside the group key is
    # the same as de-duplicating segments, and needs one shuffle.
    return (df.distinct()
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("flights")))


MONTHLY_FLIGHT_COUNTS_SQL = """
SELECT year, month, count(DISTINCT segment_id) AS flights FROM flight_segments GROUP BY year, month
"""


def monthly_passenger_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Total passengers per (year, month) over distinct segments; NULL when all are NULL."""
    s = segments(spark, folder, ["year", "month", "passengers"])
    return s.groupBy("year", "month").agg(F.sum("passengers").alias("passengers"))


MONTHLY_PASSENGER_SUMS_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments)
SELECT year, month, sum(passengers) AS passengers FROM s GROUP BY year, month
"""


def year_month_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Year-by-month table of distinct segment counts, 0 in empty cells."""
    df = read_table(spark, folder, SEGMENTS).select("year", "month", "segment_id")
    distinct = df.distinct()
    return agg.crosstab_counts(distinct, "year", "month", list(range(1, 13)),
                               [f"m{m:02d}" for m in range(1, 13)])


YEAR_MONTH_CROSSTAB_SQL = "WITH s AS (SELECT DISTINCT year, month, segment_id FROM flight_segments)\n" \
    "SELECT year, " + ", ".join(
        f"count(*) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)) + \
    " FROM s GROUP BY year"


def flight_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, distinct segments and passengers over distinct segments.

    The map step turns each row into ``(copies = 1, passengers)``; reducing
    per segment collapses copies, and a second reduce over the
    per-segment rows gives the totals. Both reduces are sums or keep-one.
    """
    df = read_table(spark, folder, SEGMENTS).select("segment_id", "passengers")
    per_segment = agg.map_reduce(df, ["segment_id"], {"copies": F.lit(1), "passengers": F.col("passengers")},
                                 {"copies": F.sum, "passengers": F.max})
    return per_segment.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_read"),
                           F.count(F.lit(1)).alias("segments"),
                           F.sum("passengers").alias("passengers"))


FLIGHT_TOTALS_SQL = """
SELECT (SELECT count(*) FROM flight_segments) AS rows_read,
       count(*) AS segments, sum(passengers) AS passengers
FROM (SELECT DISTINCT segment_id, passengers FROM flight_segments)
"""


def carrier_moment_fold(spark: SparkSession, folder: str) -> DataFrame:
    """User-written map ``(1, p, p*p, air_time)`` and reduce ``(+, +, +, max)``."""
    s = segments(spark, folder, ["carrier", "passengers", "air_time"])
    p = F.coalesce(F.col("passengers"), F.lit(0.0))
    out = agg.map_reduce(
        s, ["carrier"],
        {"segments": F.lit(1), "sum_passengers": p, "sum_sq_passengers": p * p, "max_air_time": F.col("air_time")},
        {"segments": F.sum, "sum_passengers": F.sum, "sum_sq_passengers": F.sum, "max_air_time": F.max})
    return out.withColumn("segments", F.col("segments").cast("long"))


CARRIER_MOMENT_FOLD_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments)
SELECT carrier, count(*) AS segments, sum(coalesce(passengers, 0)) AS sum_passengers,
       sum(coalesce(passengers, 0) * coalesce(passengers, 0)) AS sum_sq_passengers,
       max(air_time) AS max_air_time
FROM s GROUP BY carrier
"""


def carrier_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and year: segments, performed departures, passengers, seats and load
    factor."""
    s = segments(spark, folder, ["carrier", "year", "departures_performed", "passengers", "seats"])
    out = s.groupBy("carrier", "year").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("departures_performed").alias("departures"),
        F.sum("passengers").alias("passengers"), F.sum("seats").alias("seats"))
    return out.withColumn("load_factor", safe_ratio("passengers", "seats"))


CARRIER_YEAR_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments)
SELECT carrier, year, count(*) AS segments, sum(departures_performed) AS departures,
       sum(passengers) AS passengers, sum(seats) AS seats,
       CASE WHEN sum(seats) = 0 THEN NULL ELSE sum(passengers) / sum(seats) END AS load_factor
FROM s GROUP BY carrier, year
"""


def segment_departure_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct segment, the relative gap between scheduled and performed departures;
    NULL instead of a division error."""
    s = segments(spark, folder, ["carrier", "departures_scheduled", "departures_performed"])
    return s.select("segment_id", "carrier",
                    relative_gap("departures_scheduled", "departures_performed").alias("gap"))


SEGMENT_DEPARTURE_GAP_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments)
SELECT segment_id, carrier,
       CASE WHEN departures_performed = 0 THEN NULL
            ELSE (departures_scheduled - departures_performed) / departures_performed END AS gap
FROM s
"""


def carrier_overconfidence(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Sum of relative departure gaps per carrier; the ``k`` smallest sums."""
    s = segments(spark, folder, ["carrier", "departures_scheduled", "departures_performed"])
    gaps = s.select("carrier", relative_gap("departures_scheduled", "departures_performed").alias("r"))
    sums = gaps.where(F.col("r").isNotNull()).groupBy("carrier").agg(F.sum("r").alias("overconfidence"))
    ranked = ordering.top_k(sums, [F.col("overconfidence").asc(), F.col("carrier").asc()], k)
    return ranked.select("rank", "carrier", "overconfidence")


CARRIER_OVERCONFIDENCE_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments),
g AS (SELECT carrier, sum((departures_scheduled - departures_performed) / departures_performed) AS overconfidence
      FROM s WHERE departures_performed <> 0 AND departures_scheduled IS NOT NULL GROUP BY carrier)
SELECT CAST(row_number() OVER (ORDER BY overconfidence, carrier) AS INTEGER) AS rank, carrier, overconfidence
FROM g ORDER BY overconfidence, carrier LIMIT 10
"""


def top_destinations_2018(spark: SparkSession, folder: str, year: int = 2018, k: int = 10) -> DataFrame:
    """The ``k`` destinations with the most passengers in ``year``, ranked; the year filter
    reaches the Parquet scan."""
    s = segments(spark, folder, ["dest", "passengers"], where=F.col("year") == year)
    sums = s.where(F.col("passengers").isNotNull()).groupBy("dest").agg(F.sum("passengers").alias("passengers"))
    ranked = ordering.top_k(sums, [F.col("passengers").desc(), F.col("dest").asc()], k)
    return ranked.select("rank", "dest", "passengers")


TOP_DESTINATIONS_2018_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments WHERE year = 2018),
g AS (SELECT dest, sum(passengers) AS passengers FROM s WHERE passengers IS NOT NULL GROUP BY dest)
SELECT CAST(row_number() OVER (ORDER BY passengers DESC, dest) AS INTEGER) AS rank, dest, passengers
FROM g ORDER BY passengers DESC, dest LIMIT 10
"""


def route_top_k_per_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each year the ``k`` routes (origin, destination) with the most passengers,
    ranked."""
    s = segments(spark, folder, ["year", "origin", "dest", "passengers"])
    sums = s.where(F.col("passengers").isNotNull()).groupBy("year", "origin", "dest") \
        .agg(F.sum("passengers").alias("passengers"))
    top = ordering.top_k_per_group(sums, ["year"], [F.col("passengers").desc(), F.col("origin"), F.col("dest")], k)
    return top.select("year", "rank", "origin", "dest", "passengers")


ROUTE_TOP_K_PER_YEAR_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments),
g AS (SELECT year, origin, dest, sum(passengers) AS passengers FROM s WHERE passengers IS NOT NULL
      GROUP BY year, origin, dest),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY passengers DESC, origin, dest) AS INTEGER) AS rank
      FROM g)
SELECT year, rank, origin, dest, passengers FROM r WHERE rank <= 10
"""


# --- arg-max and summaries ---------------------------------------------------------

def longest_air_time_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The largest air time and the carrier that flew it (greatest carrier code on a tie);
    copies cannot change a maximum, so no de-duplication is needed."""
    df = read_table(spark, folder, SEGMENTS).select("air_time", "carrier")
    return agg.argmax_by_group(df, [], "air_time", ["carrier"])


LONGEST_AIR_TIME_SEGMENT_SQL = """
SELECT max(air_time) AS air_time,
       (SELECT max(carrier) FROM flight_segments WHERE air_time = (SELECT max(air_time) FROM flight_segments)) AS carrier
FROM flight_segments
"""


def carrier_longest_route_2000(spark: SparkSession, folder: str, year: int = 2000) -> DataFrame:
    """Per carrier, the longest distance flown in ``year`` and the origin and destination
    of that segment (greatest pair on a tie)."""
    s = read_table(spark, folder, SEGMENTS).select("year", "carrier", "distance", "origin", "dest") \
        .where(F.col("year") == year)
    # Copies are identical, so they cannot change a maximum: no de-duplication needed.
    return agg.argmax_by_group(s, ["carrier"], "distance", ["origin", "dest"], value_alias="max_distance")


CARRIER_LONGEST_ROUTE_2000_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments WHERE year = 2000 AND distance IS NOT NULL),
r AS (SELECT carrier, distance, origin, dest,
             row_number() OVER (PARTITION BY carrier ORDER BY distance DESC, origin DESC, dest DESC) AS rn FROM s)
SELECT carrier, distance AS max_distance, origin, dest FROM r WHERE rn = 1
"""


def carrier_passenger_moments(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Count, mean and variances of passengers per carrier.

    A small summary is kept in ``store``, a folder that the next call goes on
    from: it reads only segments loaded since (all of one load time must
    arrive together) and merges their summary with the stored one. Without
    ``store`` all segments are read.
    """
    store = store or run_folder(spark, "carrier_passenger_moments")
    last = newest_version(spark, store)
    kept = spark.read.parquet(last[1]) if last else None
    until = kept.agg(F.max("loaded_until")).head()[0] if last else None
    is_new = F.lit(True) if until is None else F.col("loaded_at") > F.lit(until)
    arrived = read_table(spark, folder, SEGMENTS).where(is_new).agg(F.max("loaded_at")).head()[0]
    if last is None or arrived is not None:
        # What arrives while this runs is left for the next call.
        new = segments(spark, folder, ["carrier", "passengers"], where=is_new & F.coalesce(F.col("loaded_at") <= F.lit(arrived), F.lit(True)))
        summaries = [agg.moment_summary(new, ["carrier"], "passengers"), *([kept.drop("loaded_until")] if last else [])]
        version = new_version(store, last[0] + 1 if last else 0)
        merged = agg.merge_moment_summaries(summaries, ["carrier"]).withColumn("loaded_until", F.lit(arrived).cast("timestamp"))
        write_marked(merged, version)
        kept = spark.read.schema(merged.schema).parquet(version)
    return agg.finalize_moments(kept, ["carrier"])


CARRIER_PASSENGER_MOMENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments)
SELECT carrier, count(passengers) AS n, avg(passengers) AS mean, var_pop(passengers) AS var_pop,
       var_samp(passengers) AS var_samp
FROM s GROUP BY carrier
"""


def flight_measures_long(spark: SparkSession, folder: str) -> DataFrame:
    """The nine segment measures reshaped to one row per (segment, measure), NULL values
    kept."""
    s = segments(spark, folder, FLIGHT_MEASURES)
    return s.unpivot("segment_id", FLIGHT_MEASURES, "measure", "value")


FLIGHT_MEASURES_LONG_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments)
""" + "\nUNION ALL\n".join(
    f"SELECT segment_id, '{m}' AS measure, {m} AS value FROM s" for m in FLIGHT_MEASURES)


def distance_range_shards(spark: SparkSession, folder: str, bound: float = 1000.0) -> DataFrame:
    """Write segments into one storage partition per distance shard."""
    s = segments(spark, folder, ["distance"])
    out = run_folder(spark, "distance_range_shards")
    return write_range_shards(spark, s, "distance", bound, out).select("segment_id", "shard", "distance")


def write_range_shards(spark: SparkSession, df: DataFrame, column: str, bound: float, path: str) -> DataFrame:
    """Split rows into ``short`` (< bound), ``long`` (>= bound) and ``none``
    (NULL) shards, written as separate partitions so that a filter on the
    shard reads only its own files."""
    shard = (F.when(F.col(column).isNull(), "none").when(F.col(column) < bound, "short").otherwise("long"))
    sharded = df.withColumn("shard", shard)
    sharded.write.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded.schema).parquet(path)


DISTANCE_RANGE_SHARDS_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments)
SELECT segment_id, CASE WHEN distance IS NULL THEN 'none' WHEN distance < 1000 THEN 'short' ELSE 'long' END AS shard,
       distance FROM s
"""


# --- completion rates ---------------------------------------------------------------

def monthly_completion(spark: SparkSession, folder: str) -> DataFrame:
    s = segments(spark, folder, ["carrier", "year", "month", "departures_scheduled", "departures_performed"])
    both = F.col("departures_scheduled").isNotNull() & F.col("departures_performed").isNotNull()
    return s.groupBy("carrier", "year", "month").agg(safe_ratio(
        F.sum(F.when(both, F.col("departures_performed"))),
        F.sum(F.when(both, F.col("departures_scheduled")))).alias("completion"))


def cumulative_completion_product(spark: SparkSession, folder: str) -> DataFrame:
    """Running product of monthly completion per carrier. The window runs over
    one row per carrier-month, bounded by the calendar."""
    m = monthly_completion(spark, folder)
    w = Window.partitionBy("carrier").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("cumulative", F.product("completion").over(w))


CUMULATIVE_COMPLETION_PRODUCT_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments),
m AS (SELECT carrier, year, month,
             sum(departures_performed) FILTER (WHERE departures_scheduled IS NOT NULL AND departures_performed IS NOT NULL)
             / nullif(sum(departures_scheduled) FILTER (WHERE departures_scheduled IS NOT NULL AND departures_performed IS NOT NULL), 0)
             AS completion
      FROM s GROUP BY carrier, year, month)
SELECT carrier, year, month, completion,
       product(completion) OVER (PARTITION BY carrier ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS cumulative
FROM m
"""


def carrier_year_completion_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and year, the number of monthly completion rates and their product."""
    m = monthly_completion(spark, folder)
    return m.groupBy("carrier", "year").agg(
        F.count("completion").alias("months"), F.product("completion").alias("product"))


CARRIER_YEAR_COMPLETION_PRODUCT_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments),
m AS (SELECT carrier, year, month,
             sum(departures_performed) FILTER (WHERE departures_scheduled IS NOT NULL AND departures_performed IS NOT NULL)
             / nullif(sum(departures_scheduled) FILTER (WHERE departures_scheduled IS NOT NULL AND departures_performed IS NOT NULL), 0)
             AS completion
      FROM s GROUP BY carrier, year, month)
SELECT carrier, year, count(completion) AS months, product(completion) AS product FROM m GROUP BY carrier, year
"""


# --- ordered series -------------------------------------------------------------------

def daily_passenger_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Daily passenger totals with trailing 5- and 10-day means, from the 5th day."""
    s = segments(spark, folder, ["year", "month", "day", "passengers"])
    daily = s.groupBy("year", "month", "day").agg(F.sum("passengers").alias("passengers")) \
        .select(date_from_parts("year", "month", "day").alias("flight_date"), "passengers") \
        .where(F.col("flight_date").isNotNull())
    return rolling.moving_averages(daily, "flight_date", "passengers", [5, 10], start_at=5) \
        .select("flight_date", "passengers", "ma5", "ma10")


DAILY_PASSENGER_MOVING_AVERAGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments),
d AS (SELECT make_date(year, month, day) AS flight_date, sum(passengers) AS passengers FROM s GROUP BY year, month, day),
w AS (SELECT flight_date, passengers,
             row_number() OVER (ORDER BY flight_date) AS r,
             avg(passengers) OVER (ORDER BY flight_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5,
             avg(passengers) OVER (ORDER BY flight_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma10a
      FROM d)
SELECT flight_date, passengers, ma5, CASE WHEN r >= 10 THEN ma10a END AS ma10 FROM w WHERE r >= 5
"""


def segment_global_order(spark: SparkSession, folder: str) -> DataFrame:
    """The 1-based position of every distinct segment in (date, id) order, computed from
    range partitions and per-range counts rather than one sorted task."""
    s = segments(spark, folder, ["year", "month", "day"])
    placed = ordering.ordered_position(s, ORDER, position_col="position")
    return placed.select("segment_id", date_from_parts("year", "month", "day").alias("flight_date"), "position")


SEGMENT_GLOBAL_ORDER_SQL = """
WITH s AS (SELECT DISTINCT segment_id, year, month, day FROM flight_segments)
SELECT segment_id, make_date(year, month, day) AS flight_date,
       row_number() OVER (ORDER BY year, month, day, segment_id) AS position
FROM s
"""


def rolling_payload_regression(spark: SparkSession, folder: str, width: int = 1000,
                               block_rows: int = 200_000) -> DataFrame:
    """Least squares of payload on seats, passengers, freight, mail and distance over every
    trailing window of ``width`` segments in date order (complete rows only); one
    coefficient row per window end, NULL when the window is rank-deficient. Windows are
    computed in parallel blocks, never one task over all rows."""
    s = segments(spark, folder, ["year", "month", "day", "payload", *REGRESSORS])
    return rolling.rolling_ols(s, ORDER, "payload", REGRESSORS, COEFFICIENTS, "segment_id", width, block_rows)


def payload_ols_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Independent least-squares fits of payload on five traffic measures, one per carrier,
    stacked; each carrier reduces to one row of moments, so a hot carrier costs no more
    than a cold one."""
    s = segments(spark, folder, ["carrier", "payload", *REGRESSORS])
    return stats.ols_by_group(s, ["carrier"], "payload", REGRESSORS, COEFFICIENTS)


def carrier_sliding_passenger_sum(spark: SparkSession, folder: str, width: int = 10,
                                  block_rows: int = 1_000_000) -> DataFrame:
    """Per carrier, passengers summed over each trailing window of ``width`` segments in
    date order (from the ``width``-th segment on)."""
    s = segments(spark, folder, ["carrier", "year", "month", "day", "passengers"])
    out = rolling.sliding_sum_by_group(s, ["carrier"], ORDER, "passengers", width, "window_sum", block_rows)
    return out.select("segment_id", "carrier", "window_sum")


CARRIER_SLIDING_PASSENGER_SUM_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_segments),
w AS (SELECT segment_id, carrier,
             row_number() OVER (PARTITION BY carrier ORDER BY year, month, day, segment_id) AS pos,
             sum(coalesce(passengers, 0)) OVER (PARTITION BY carrier ORDER BY year, month, day, segment_id
                                                ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS window_sum
      FROM s)
SELECT segment_id, carrier, CAST(window_sum AS DOUBLE) AS window_sum FROM w WHERE pos >= 10
"""


def carrier_running_median_passengers(spark: SparkSession, folder: str, block_rows: int = 200_000) -> DataFrame:
    """For each segment, the exact median of its carrier's passengers up to and including
    it in date order."""
    s = segments(spark, folder, ["carrier", "year", "month", "day", "passengers"])
    out = rolling.running_median_by_group(s, ["carrier"], ORDER, "passengers", ["segment_id"],
                                          "running_median", block_rows)
    return out.select("segment_id", "carrier", "running_median")


# --- medians ---------------------------------------------------------------------------

def exact_median_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated median of passengers, answered by SQL over a registered view."""
    s = segments(spark, folder, ["passengers"])
    return quantiles.exact_quantile_sql(spark, s, "passengers", "segment_passengers")


EXACT_MEDIAN_PASSENGERS_SQL = """
WITH s AS (SELECT DISTINCT segment_id, passengers FROM flight_segments)
SELECT count(passengers) AS n, quantile_cont(passengers, 0.5) AS median FROM s
"""


def approx_passenger_median(spark: SparkSession, folder: str, rel_error: float = 1e-5) -> DataFrame:
    """An observed passenger value within a relative rank error of the median (quantile
    sketch, no interpolation)."""
    s = segments(spark, folder, ["passengers"])
    return quantiles.approx_quantile(s, "passengers", 0.5, rel_error)


def lower_middle_order_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """The floor(n/2)-th smallest passenger value (the sort-and-pick median), found by
    bracketing rather than a full sort."""
    s = segments(spark, folder, ["passengers"])
    out = quantiles.exact_quantile_by_group(s, "passengers", ranks=quantiles.lower_middle_ranks)
    return out.select("n", F.floor(F.col("n") / 2).cast("long").alias("k"), "value")


LOWER_MIDDLE_ORDER_STATISTIC_SQL = """
WITH s AS (SELECT DISTINCT segment_id, passengers FROM flight_segments WHERE passengers IS NOT NULL),
r AS (SELECT passengers, row_number() OVER (ORDER BY passengers) AS rk, count(*) OVER () AS n FROM s)
SELECT n, n // 2 AS k, passengers AS value FROM r WHERE rk = n // 2
"""


def carrier_exact_median_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median payload per carrier without gathering any carrier's values in one
    place."""
    s = segments(spark, folder, ["carrier", "payload"])
    out = quantiles.exact_quantile_by_group(s, "payload", ["carrier"])
    return out.select("carrier", "n", F.col("value").alias("median"))


CARRIER_EXACT_MEDIAN_PAYLOAD_SQL = """
WITH s AS (SELECT DISTINCT segment_id, carrier, payload FROM flight_segments WHERE payload IS NOT NULL)
SELECT carrier, count(*) AS n, quantile_cont(payload, 0.5) AS median FROM s GROUP BY carrier
"""


def median_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger median by four methods, with each one's gap from the exact value."""
    s = segments(spark, folder, ["passengers"])
    exact = quantiles.exact_quantile_sql(spark, s, "passengers", "segment_passengers") \
        .select(F.lit("exact").alias("method"), F.col("median").alias("value"))
    approx = quantiles.approx_quantile(s, "passengers", 0.5, 1e-5) \
        .select(F.lit("approximate").alias("method"), "value")
    # Both exact selections share one bracketing pass over the values.
    both = quantiles.exact_order_statistics(s, "passengers", [], {
        "order_statistic": quantiles.lower_middle_ranks,
        "distributed": lambda n: quantiles.interpolated_ranks(n, 0.5)})
    selected = both.select(F.explode(F.array(
        F.struct(F.lit("order_statistic").alias("method"), F.col("order_statistic").alias("value")),
        F.struct(F.lit("distributed").alias("method"), F.col("distributed").alias("value")))).alias("m")) \
        .select("m.method", "m.value")
    methods = exact.unionByName(approx).unionByName(selected)
    # Four rows: the exact value is spread to each by a window over them.
    ref = F.max(F.when(F.col("method") == "exact", F.col("value"))).over(Window.partitionBy(F.lit(0)))
    return methods.select("method", "value", (F.col("value") - ref).alias("gap"))


# --- likelihood, density and samples ----------------------------------------------------

def passenger_log_likelihood_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Normal log-likelihood of all passenger values for each (mu, sigma) on a fixed grid,
    from one pass of sufficient statistics."""
    s = segments(spark, folder, ["passengers"])
    return stats.normal_log_likelihood_grid(s, "passengers", list(range(500, 3001, 500)), [500, 1000, 1500, 2000])


PASSENGER_LOG_LIKELIHOOD_GRID_SQL = """
WITH s AS (SELECT DISTINCT segment_id, passengers FROM flight_segments WHERE passengers IS NOT NULL),
g AS (SELECT CAST(mu AS DOUBLE) AS mu, CAST(sigma AS DOUBLE) AS sigma
      FROM range(500, 3001, 500) t(mu), range(500, 2001, 500) u(sigma))
SELECT mu, sigma, count(passengers) AS n,
       sum(-ln(sigma) - 0.5 * ln(2 * pi()) - (passengers - mu) ^ 2 / (2 * sigma ^ 2)) AS log_likelihood
FROM g, s GROUP BY mu, sigma
"""


def normal_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Normal density with the sample mean and deviation of passengers on mean +- 200 in
    steps of 10."""
    s = segments(spark, folder, ["passengers"])
    return stats.normal_density_grid(s, "passengers", 200, 10)


NORMAL_DENSITY_GRID_SQL = """
WITH s AS (SELECT DISTINCT segment_id, passengers FROM flight_segments WHERE passengers IS NOT NULL),
m AS (SELECT avg(passengers) AS m, stddev_samp(passengers) AS sd, count(*) AS n FROM s)
SELECT CAST(o AS INTEGER) AS offset, m + o AS x, exp(-(o * o) / (2 * sd * sd)) / (sd * sqrt(2 * pi())) AS density
FROM m, range(-200, 201, 10) t(o) WHERE n >= 2
"""


def bernoulli_segment_sample(spark: SparkSession, folder: str, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """Each distinct segment kept with probability ``fraction``, decided by a hash of seed
    and id (repeatable, partition-independent)."""
    s = segments(spark, folder, ["carrier", "year", "month", "passengers"])
    return sampling.bernoulli_sample(s, fraction, seed, "segment_id") \
        .select("segment_id", "carrier", "year", "month", "passengers")


def uniform_segment_sample(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct segments, uniformly and repeatably by seed."""
    s = segments(spark, folder, ["carrier", "passengers"])
    return sampling.sample_exactly(s, n, seed, "segment_id").select("segment_id", "carrier", "passengers")


def sampling_precision_curve(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Mean, deviation and standard error of passengers for nested uniform samples of 80 to
    40,960 segments."""
    s = segments(spark, folder, ["passengers"])
    return stats.sampling_precision(s, "passengers", "segment_id", [40 * 2 ** k for k in range(1, 11)], seed)


def bootstrap_mean_interval(spark: SparkSession, folder: str, replicates: int = 200, seed: int = 42) -> DataFrame:
    """Percentile bootstrap 95% interval of mean passengers from ``replicates`` Poisson-
    weighted replicates."""
    s = segments(spark, folder, ["passengers"])
    return stats.bootstrap_mean_interval(s, "passengers", "segment_id", replicates, seed)


def carrier_distance_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and year, passenger-miles, seat-miles and their ratio (the
    distance-weighted load factor), over distinct segments where passengers,
    seats and distance are all known; NULL ratio when seat-miles are 0."""
    known = F.col("passengers").isNotNull() & F.col("seats").isNotNull() & F.col("distance").isNotNull()
    s = segments(spark, folder, ["carrier", "year", "passengers", "seats", "distance"], where=known)
    out = s.groupBy("carrier", "year").agg(
        F.sum(F.col("passengers") * F.col("distance")).alias("passenger_miles"),
        F.sum(F.col("seats") * F.col("distance")).alias("seat_miles"))
    return out.withColumn("load_factor", safe_ratio("passenger_miles", "seat_miles"))


CARRIER_DISTANCE_LOAD_FACTOR_SQL = """
WITH s AS (SELECT DISTINCT segment_id, carrier, year, passengers, seats, distance FROM flight_segments
           WHERE passengers IS NOT NULL AND seats IS NOT NULL AND distance IS NOT NULL)
SELECT carrier, year, sum(passengers * distance) AS passenger_miles, sum(seats * distance) AS seat_miles,
       sum(passengers * distance) / nullif(sum(seats * distance), 0) AS load_factor
FROM s GROUP BY carrier, year
"""


def carrier_route_concentration(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per carrier and year, how concentrated its passengers are on few
    routes: the number of routes, the share carried by its ``k`` busiest
    routes and the Herfindahl index (sum of squared route shares). Routes
    with no known passengers are left out; carrier-years whose routes carry
    no passengers get NULL shares."""
    s = segments(spark, folder, ["carrier", "year", "origin", "dest", "passengers"],
                 where=F.col("passengers").isNotNull())
    routes = s.groupBy("carrier", "year", "origin", "dest").agg(F.sum("passengers").alias("p"))
    # One row per route of a carrier-year: bounded by the carrier's routes.
    w = Window.partitionBy("carrier", "year")
    ranked = routes.withColumn("_total", F.sum("p").over(w)).withColumn(
        "_rank", F.row_number().over(w.orderBy(F.col("p").desc(), "origin", "dest")))
    share = F.try_divide(F.col("p"), F.col("_total"))
    return ranked.groupBy("carrier", "year").agg(
        F.count(F.lit(1)).alias("routes"),
        F.try_divide(F.sum(F.when(F.col("_rank") <= k, F.col("p"))), F.first("_total")).alias("top_share"),
        F.sum(share * share).alias("herfindahl"))


CARRIER_ROUTE_CONCENTRATION_SQL = """
WITH s AS (SELECT DISTINCT segment_id, carrier, year, origin, dest, passengers FROM flight_segments
           WHERE passengers IS NOT NULL),
r AS (SELECT carrier, year, origin, dest, sum(passengers) AS p FROM s GROUP BY carrier, year, origin, dest),
t AS (SELECT *, sum(p) OVER (PARTITION BY carrier, year) AS total,
             row_number() OVER (PARTITION BY carrier, year ORDER BY p DESC, origin, dest) AS rk FROM r)
SELECT carrier, year, count(*) AS routes,
       CASE WHEN max(total) = 0 THEN NULL ELSE sum(p) FILTER (WHERE rk <= 10) / max(total) END AS top_share,
       sum(CASE WHEN total = 0 THEN NULL ELSE (p / total) * (p / total) END) AS herfindahl
FROM t GROUP BY carrier, year
"""


def route_service_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, the months with flights and the longest unbroken run of
    them. The user-written reduce merges sets of months, counted from year 0,
    so any split of the segments gives the same result."""
    served = read_table(spark, folder, SEGMENTS).where("departures_performed > 0 AND month BETWEEN 1 AND 12") \
        .select("origin", "dest", (F.col("year") * 12 + F.col("month") - 1).alias("m")).distinct()
    routes = agg.reduce_by_key(served, lambda row: [(row[:2], ([row[2]],))], lambda a, b: (sorted({*a[0], *b[0]}),),
                               "origin string, dest string", "months array<int>")
    # Consecutive months have the same distance from their place in the list.
    runs = F.transform("months", lambda m, i: m - i)
    best = F.array_max(F.transform(F.array_distinct("runs"), lambda r: F.struct(
        F.size(F.filter("runs", lambda x: x == r)).alias("length"), (-r).alias("earliest"))))
    first_day = lambda m: F.make_date(F.floor(m / 12).cast("int"), m % 12 + 1, F.lit(1))
    start = -F.col("best.earliest") + F.array_position("runs", -F.col("best.earliest")).cast("int") - 1
    return routes.withColumn("runs", runs).withColumn("best", best).select(
        "origin", "dest", first_day(F.array_min("months")).alias("first_month"), first_day(F.array_max("months")).alias("last_month"),
        F.size("months").cast("long").alias("months_served"), F.col("best.length").cast("long").alias("longest_run"),
        first_day(start).alias("run_start"))


ROUTE_SERVICE_RUNS_SQL = """
WITH m AS (SELECT DISTINCT origin, dest, year * 12 + month - 1 AS m FROM flight_segments
           WHERE departures_performed > 0 AND month BETWEEN 1 AND 12),
r AS (SELECT *, m - row_number() OVER (PARTITION BY origin, dest ORDER BY m) AS run FROM m),
g AS (SELECT origin, dest, count(*) AS n, min(m) AS start, max(m) AS stop FROM r GROUP BY origin, dest, run),
b AS (SELECT *, first_value(start) OVER (PARTITION BY origin, dest ORDER BY n DESC, start) AS best FROM g)
SELECT origin, dest, make_date(min(start) // 12, min(start) % 12 + 1, 1) AS first_month,
       make_date(max(stop) // 12, max(stop) % 12 + 1, 1) AS last_month, CAST(sum(n) AS BIGINT) AS months_served,
       max(n) AS longest_run, make_date(min(best) // 12, min(best) % 12 + 1, 1) AS run_start
FROM b GROUP BY origin, dest
"""


def payload_online_prediction(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Predict the payload of each month's arrivals from a model learned on
    all earlier arrivals, then learn from them. ``store`` is the folder of
    earlier models that this run goes on from; without it a new one begins."""
    store = store or run_folder(spark, "payload_online_prediction")
    learn_arrivals(spark, read_table(spark, folder, SEGMENTS), store)
    return spark.read.parquet(store).select("batch", "learned_from", "predicted", "rmse")


def learn_arrivals(spark: SparkSession, arrivals: DataFrame, store: str) -> None:
    """Predict and learn the batches of ``arrivals`` (calendar months of
    ``loaded_at``) that are later than all in ``store``.

    A model is the matrix of summed products of the measures, so learning a
    batch adds its matrix. Only those matrices, one for each month, reach the driver.
    """
    columns = [*REGRESSORS, "payload"]
    rows = arrivals.dropna(subset=columns).select("segment_id", F.trunc("loaded_at", "month").alias("batch"), *columns)
    size = len(columns) + 1
    known, total = path_exists(spark, store), np.zeros((size, size))
    if known:
        last = spark.read.parquet(store).agg(F.max_by(F.struct("batch", "sums"), "batch").alias("last")).head().last
        if last:
            rows, total = rows.where(F.col("batch") > F.lit(last.batch)), np.array(last.sums).reshape(size, size)
    rows = stored(agg.drop_copies(rows), "payload-arrivals")
    terms = [F.lit(1.0), *map(F.col, columns)]
    sums = rows.groupBy("batch").agg(F.array(*[F.sum(a * b) for a in terms for b in terms]).alias("sums"))
    models = []
    for batch, own in sorted(map(tuple, sums.collect())):
        found = stats.least_squares_from_sums(total)
        total = total + np.array(own).reshape(size, size)
        models.append((batch, int(total[0, 0] - own[0]), None if found is None else found.tolist(), total.ravel().tolist()))
    model = spark.createDataFrame(models, "batch date, learned_from long, model array<double>, sums array<double>")
    predicted = F.col("model")[0]
    for i, name in enumerate(REGRESSORS, 1):
        predicted = predicted + F.col("model")[i] * F.col(name)
    errors = rows.join(F.broadcast(model.select("batch", "model")), "batch").groupBy("batch").agg(
        F.count(F.lit(1)).alias("predicted"), F.sqrt(F.avg((F.col("payload") - predicted) ** 2)).alias("rmse"))
    model.join(errors, "batch").write.mode("append").parquet(store)
