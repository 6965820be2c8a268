"""Results that later runs of a job find, go on from and replace.

A job with a store writes every new state of its result to a folder of its
own, numbered upwards. Spark marks a folder once all of it is written, and
readers take the highest number with a mark. So a run that is killed midway
leaves the earlier result in place, a repeated write of the same number
changes nothing, and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_MARK = "_SUCCESS"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    hadoop_path, files = _file_system(spark, path)
    return bool(files.exists(hadoop_path))


def _listed(spark: SparkSession, path: str) -> list[str]:
    hadoop_path, files = _file_system(spark, path)
    return [str(s.getPath().getName()) for s in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []


def write_marked(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to the new folder ``path``, marked when complete."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy(*partition_by).parquet(path)


def new_version(store: str, number: int) -> str:
    """A new folder for state ``number`` of a result."""
    return f"{store}/epoch={number}/{uuid.uuid4().hex}"


def newest_version(spark: SparkSession, store: str, last_part: str = "") -> tuple[int, str] | None:
    """Number and folder of the newest complete state, None if there is none.

    If a state has several tables, ``last_part`` names the one that is
    written last.
    """
    numbers = [int(name.partition("=")[2]) for name in _listed(spark, store) if name.startswith("epoch=")]
    for number in sorted(numbers, reverse=True):
        for run in sorted(_listed(spark, f"{store}/epoch={number}")):
            folder = f"{store}/epoch={number}/{run}"
            if path_exists(spark, "/".join(filter(None, (folder, last_part, _MARK)))):
                return number, folder
    return None


def read_newest(spark: SparkSession, store: str, schema) -> DataFrame:
    """The newest complete state of a result with one table, or no rows."""
    found = newest_version(spark, store)
    return spark.read.schema(schema).parquet(found[1]) if found else spark.createDataFrame([], schema)
