"""Jobs with a store go on from their last complete run, also after one that
was killed midway, and handle empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerolith import versions
from aerolith.plans import flights, quotes
from aerolith.sources.tables import read_table
from aerolith.streaming import runner
from conftest import assert_same_rows


def add_lines(scratch, lines, part):
    lines.toPandas().to_parquet(f"{scratch}/quote_feed{part}.parquet")


def totals(df):
    return {r.character: r.tokens for r in df.collect()}


def test_token_totals_go_on_after_a_restart(spark, odd, scratch):
    lines = read_table(spark, odd, "quote_feed")
    store, last = f"{scratch}/store", lines.agg(F.max("line_no")).head()[0]
    first = lines.where(F.col("line_no") <= last // 2)
    add_lines(scratch, first, "")
    seen = totals(quotes.speaker_token_counts_stream(spark, scratch, store))
    assert totals(quotes.speaker_token_counts_stream(spark, scratch, store)) == seen
    add_lines(scratch, lines.where(F.col("line_no") > last // 2), "-2")
    assert_same_rows(quotes.speaker_token_counts_stream(spark, scratch, store), quotes.SPEAKER_TOKEN_COUNTS_STREAM_SQL, odd)
    assert totals(quotes.speaker_token_counts_stream(spark, scratch, store)) != seen


def test_token_totals_survive_a_killed_run(spark, odd, scratch, monkeypatch):
    lines = read_table(spark, odd, "quote_feed")
    store, last = f"{scratch}/store", lines.agg(F.max("line_no")).head()[0]
    add_lines(scratch, lines.where(F.col("line_no") <= last // 2), "")
    seen = totals(quotes.speaker_token_counts_stream(spark, scratch, store))
    add_lines(scratch, lines.where(F.col("line_no") > last // 2), "-2")

    def killed(df, path, partition_by=()):
        df.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        raise RuntimeError("killed")

    with monkeypatch.context() as patch:
        patch.setattr(runner, "write_marked", killed)
        with pytest.raises(Exception, match="killed"):
            quotes.speaker_token_counts_stream(spark, scratch, store)
    schema = "character string, tokens long"
    assert totals(versions.read_newest(spark, f"{store}/out", schema)) == seen
    assert_same_rows(quotes.speaker_token_counts_stream(spark, scratch, store), quotes.SPEAKER_TOKEN_COUNTS_STREAM_SQL, odd)


def test_moments_go_on_from_their_summary(spark, sf0001, scratch, monkeypatch):
    segments = read_table(spark, sf0001, "flight_segments")
    middle = segments.agg(F.expr("percentile_approx(loaded_at, 0.5)")).head()[0]
    os.makedirs(f"{scratch}/early")
    segments.where(F.col("loaded_at") <= F.lit(middle)).write.parquet(f"{scratch}/early/flight_segments.parquet")
    store = f"{scratch}/store"
    early = flights.carrier_passenger_moments(spark, f"{scratch}/early", store).collect()

    def killed(df, path, partition_by=()):
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        raise RuntimeError("killed")

    with monkeypatch.context() as patch:
        patch.setattr(flights, "write_marked", killed)
        with pytest.raises(RuntimeError):
            flights.carrier_passenger_moments(spark, sf0001, store)
    assert sorted(map(tuple, flights.carrier_passenger_moments(spark, f"{scratch}/early", store).collect())) == sorted(map(tuple, early))
    for _ in range(2):
        assert_same_rows(flights.carrier_passenger_moments(spark, sf0001, store), flights.CARRIER_PASSENGER_MOMENTS_SQL, sf0001)
    assert versions.newest_version(spark, store)[0] == 1


def test_loads_replace_the_table(spark, odd, scratch):
    assert flights.loaded_segments(spark, scratch) is None
    for number in range(2):
        loaded = flights.flight_segment_load(spark, odd, scratch)
        assert versions.newest_version(spark, scratch, "quarantine")[0] == number
    table, quarantine = flights.loaded_segments(spark, scratch)
    assert table.count() == loaded.count()
    assert table.count() + quarantine.count() == read_table(spark, odd, "flight_segments").count()
    assert "PartitionFilters: [isnotnull(year" in table.where("year = 2019")._jdf.queryExecution().toString()


def test_empty_tables(spark, sf0001, scratch):
    read_table(spark, sf0001, "flight_segments").limit(0).write.parquet(f"{scratch}/flight_segments.parquet")
    read_table(spark, sf0001, "quote_feed").limit(0).write.parquet(f"{scratch}/quote_feed.parquet")
    for job in (flights.flight_segment_load, flights.distance_range_shards, flights.carrier_passenger_moments, quotes.speaker_token_counts_stream):
        assert job(spark, scratch).collect() == []
    bad = read_table(spark, sf0001, "flight_segments").limit(5).withColumn("carrier", F.lit(None).cast("string"))
    bad.write.parquet(f"{scratch}/bad/flight_segments.parquet")
    assert flights.flight_segment_load(spark, f"{scratch}/bad", f"{scratch}/store").collect() == []
    assert flights.loaded_segments(spark, f"{scratch}/store")[1].count() == 5
