"""Line streams: one ``value`` string per line, from a folder of text files,
a Kafka topic or a TCP socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_stream(spark: SparkSession, fmt: str, **options) -> DataFrame:
    """Open a stream of text lines as a ``value`` column.

    ``fmt`` is ``"text"`` (``path=`` a folder; new files are new input),
    ``"kafka"`` (``kafka.bootstrap.servers=``, ``subscribe=``; needs the
    Kafka connector on the class path) or ``"socket"`` (``host=``,
    ``port=``; for demonstrations only, as it keeps no replayable offsets).
    """
    options = dict(options)
    path = options.pop("path", None)
    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(path) if path is not None else reader.load()
    if fmt == "kafka":
        return df.select(F.col("value").cast("string").alias("value"), "timestamp", "offset", "partition")
    return df.select(F.col("value").cast("string").alias("value"))
