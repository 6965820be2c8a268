"""Running streaming queries into durable sinks.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off and neither loses nor repeats input. Three sink
shapes cover the jobs:

* ``append``: new rows are appended to a Parquet (or JSON, CSV) folder by
  the file sink, whose commit log makes each micro-batch exactly-once.
* ``complete``: every trigger writes the whole result table as a new version
  (see ``aerolith.versions``); readers take the newest complete one.
* ``update``: each trigger writes only the changed keys into its own epoch
  folder; ``latest_per_key`` reads back the current value of every key.

``trigger`` is ``None`` for "process what is there and stop" (used by batch
runs and tests) or a processing-time interval such as ``"5 seconds"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolith.session import run_folder
from aerolith.versions import new_version, path_exists, read_newest, write_marked


def _with_trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def _finish(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    if trigger is None:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def start_append(sdf: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 trigger: str | None = None, options: dict | None = None,
                 partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append the stream's rows to files under ``path``."""
    writer = (sdf.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _finish(_with_trigger(writer, trigger).start(), trigger)


def start_complete(sdf: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Write the whole aggregated table on every trigger, as a version with
    the number of the micro-batch."""
    def write(batch: DataFrame, epoch: int) -> None:
        write_marked(batch, new_version(path, epoch))

    writer = sdf.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _finish(_with_trigger(writer, trigger).start(), trigger)


def start_update(sdf: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Write only the keys that changed in each trigger, one folder per epoch.

    Rewriting an epoch's folder on replay makes the sink idempotent.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")

    writer = sdf.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _finish(_with_trigger(writer, trigger).start(), trigger)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The last value written for each key by an ``update`` sink.

    Each epoch holds one row per changed key, so the window below sees one
    row per key and epoch.
    """
    reader = spark.read
    df = reader.parquet(path) if schema is None else reader.schema(schema).parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "epoch")


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a sink folder, or an empty table when no batch produced rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def drain_append(spark: SparkSession, job: str, sdf: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Append ``sdf`` to files until the input is drained; return them."""
    run = run_folder(spark, job)
    start_append(sdf, f"{run}/out", f"{run}/checkpoint")
    return read_or_empty(spark, f"{run}/out", schema or sdf.schema)


def drain_complete(spark: SparkSession, job: str, sdf: DataFrame, store: str | None = None) -> DataFrame:
    """Run a complete-mode query until drained; return the final table.

    With ``store``, a folder that the job keeps, the query goes on from the
    input and the totals where its last run ended. Without it, it starts anew.
    """
    store = store or run_folder(spark, job)
    start_complete(sdf, f"{store}/out", f"{store}/checkpoint")
    return read_newest(spark, f"{store}/out", sdf.schema)


def drain_updates(spark: SparkSession, job: str, sdf: DataFrame, keys: list[str]) -> DataFrame:
    """Run an update-mode query until drained; return each key's last row."""
    run = run_folder(spark, job)
    start_update(sdf, f"{run}/out", f"{run}/checkpoint")
    if not path_exists(spark, f"{run}/out"):
        return spark.createDataFrame([], sdf.schema)
    return latest_per_key(spark, f"{run}/out", keys).select(*sdf.columns)


def start_console(sdf: DataFrame, mode: str = "append", trigger: str | None = "5 seconds",
                  truncate: bool = False) -> StreamingQuery:
    """Print each micro-batch; for watching a feed by hand."""
    writer = sdf.writeStream.format("console").outputMode(mode).option("truncate", truncate)
    return _with_trigger(writer, trigger).start()


def start_memory(sdf: DataFrame, name: str, mode: str = "complete", trigger: str | None = None) -> StreamingQuery:
    """Expose the result as an in-memory table ``name`` for SQL; the table
    lives in the driver, so only for small results and tests."""
    writer = sdf.writeStream.format("memory").queryName(name).outputMode(mode)
    return _finish(_with_trigger(writer, trigger).start(), trigger)
