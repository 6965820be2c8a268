"""File readers: delimited text and raw lines by glob, from any file system
Spark can reach (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   schema: T.StructType | None = None) -> DataFrame:
    """Comma, semicolon or tab separated files.

    With a ``schema`` the types are declared (no inference pass, and a
    malformed value becomes NULL); without one Spark infers them with an
    extra pass over the data, which suits exploration only.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("encoding", "UTF-8")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_text_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of every file matching ``pattern``, with its file name."""
    return spark.read.text(pattern).withColumn("file", F.input_file_name())


def line_census(lines: DataFrame, text: str = "value", order: str | None = None) -> DataFrame:
    """Number of lines and the first line (smallest ``order`` when given)."""
    first = F.min_by(F.col(text), F.col(order)) if order else F.first(text)
    return lines.agg(F.count(F.lit(1)).alias("lines"), first.alias("first_line"))
