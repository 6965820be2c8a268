"""Table readers with declared schemas.

Every reader takes the folder that holds one Parquet file (or folder) per
table. Declared schemas make a type change in the export fail at read time
instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHT_SEGMENT_SCHEMA = T.StructType([
    T.StructField("segment_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("departures_scheduled", T.DoubleType()),
    T.StructField("departures_performed", T.DoubleType()),
    T.StructField("seats", T.DoubleType()),
    T.StructField("passengers", T.DoubleType()),
    T.StructField("freight", T.DoubleType()),
    T.StructField("mail", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("payload", T.DoubleType()),
    T.StructField("air_time", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The nine numeric measures of a flight segment, in export order.
FLIGHT_MEASURES = [
    "departures_scheduled", "departures_performed", "seats", "passengers",
    "freight", "mail", "distance", "payload", "air_time",
]

LINE_FEED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

CHANGE_FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("data", T.StringType()),
])

WEARER_SCHEMA = T.StructType([
    T.StructField("user_code", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
])

WATCHED_PAGE_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

QUOTE_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("speaker_label", T.StringType()),
    T.StructField("html", T.StringType()),
])

DIGIT_IMAGE_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
])

PRICE_ROW_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("vcpu", T.StringType()),
    T.StructField("memory", T.StringType()),
    T.StructField("storage", T.StringType()),
    T.StructField("price", T.StringType()),
])

SCHEMAS = {
    "flight_segments": FLIGHT_SEGMENT_SCHEMA,
    "motion_feed": LINE_FEED_SCHEMA,
    "pulse_feed": LINE_FEED_SCHEMA,
    "quote_feed": LINE_FEED_SCHEMA,
    "change_feed": CHANGE_FEED_SCHEMA,
    "wearers": WEARER_SCHEMA,
    "watched_pages": WATCHED_PAGE_SCHEMA,
    "quote_pages": QUOTE_PAGE_SCHEMA,
    "digit_images": DIGIT_IMAGE_SCHEMA,
    "price_rows": PRICE_ROW_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared schema if known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_trigger: int | None = 64) -> DataFrame:
    """Open table ``name`` in ``folder`` as a file stream.

    The table may be one file or a folder of part files; later arrivals
    named ``<name>-<anything>.parquet`` are picked up as new input. At most
    ``files_per_trigger`` new files enter one micro-batch, which bounds batch
    size when a backlog is replayed.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")
