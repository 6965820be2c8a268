"""Named tables: registering data under a name and importing from a named table.

The same calls work for a JDBC table, a metastore table or a temporary
view, since all of them resolve through the session catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class MissingTableError(LookupError):
    """Raised when a job asks for a table the catalog does not know."""


def register_view(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Register ``df`` under ``name``, replacing an earlier registration."""
    df.createOrReplaceTempView(name)
    return name


def import_rows(spark: SparkSession, table: str, columns: Sequence[str], n: int) -> DataFrame:
    """The chosen ``columns`` of at most ``n`` rows of ``table``.

    The table's existence is checked first so a typo fails with a clear
    message rather than an analysis error deep in a plan. Only the chosen
    columns are read (the projection reaches the scan) and the limit stops
    the scan once ``n`` rows are found.
    """
    if not spark.catalog.tableExists(table):
        raise MissingTableError(f"table {table!r} does not exist")
    return spark.table(table).select(*columns).limit(n)


def read_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1, properties: dict | None = None) -> DataFrame:
    """Read chosen columns of a database table, split into ``partitions``
    range reads on ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load().select(*columns)


def query_jdbc(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Run ``sql`` inside the database and fetch only its (small) result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
