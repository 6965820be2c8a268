"""Readers, line streams, sinks and relational helpers on small inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolith.operators.relational import append_rows, apply_per_group, drop_incomplete, like_filter, project
from aerolith.sources.files import line_census, read_delimited, read_text_glob
from aerolith.sources.streams import line_stream
from aerolith.streaming import runner


def test_delimited_and_text(spark, scratch):
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as fh:
        fh.write("name;vcpu\nx;8\ny;\n")
    df = read_delimited(spark, f"{scratch}/a.csv", sep=";", schema="name string, vcpu int")
    assert [tuple(r) for r in df.orderBy("name").collect()] == [("x", 8), ("y", None)]
    with open(f"{scratch}/b.txt", "w", encoding="utf-8") as fh:
        fh.write("first\nsecond\n")
    lines = read_text_glob(spark, f"{scratch}/*.txt")
    assert line_census(lines).collect()[0].lines == 2


def test_text_line_stream_and_memory_sink(spark, scratch):
    import os
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/1.txt", "w", encoding="utf-8") as fh:
        fh.write('{"a": 1}\n{"a": 2}\n')
    sdf = line_stream(spark, "text", path=f"{scratch}/in")
    runner.start_memory(sdf.groupBy().count(), "line_counts_test")
    assert spark.table("line_counts_test").collect()[0][0] == 2


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "stairsup", None), (2, "walk", 1.0), (3, None, None)], "id int, gt string, x double")
    assert [r.id for r in like_filter(df, "gt", "%stairs%").collect()] == [1]
    assert drop_incomplete(df).count() == 1 and drop_incomplete(df, "all", ["gt", "x"]).count() == 2
    assert project(df, ["id"], exprs={"two": F.col("id") * 2}).columns == ["id", "two"]
    other = spark.createDataFrame([(9, 1.5)], "id int, x double")
    assert append_rows(df, other).where(F.col("id") == 9).collect()[0].gt is None

    def size(pdf):
        return pdf.groupby("gt", dropna=False).size().reset_index(name="n").assign(gt=lambda d: d["gt"].astype(object))

    got = apply_per_group(df.where(F.col("gt").isNotNull()), ["gt"], size, "gt string, n long").collect()
    assert sorted((r.gt, r.n) for r in got) == [("stairsup", 1), ("walk", 1)]
