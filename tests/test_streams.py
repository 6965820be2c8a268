"""Sensor stream jobs: each streaming result equals its batch form, restarts
neither lose nor repeat rows, and the hand-computed cases hold."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolith.plans import sensors
from aerolith.streaming import runner


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_stream_equals_batch(spark, request, which):
    sf001 = request.getfixturevalue(which)
    streamed = sensors.motion_stream_clean(spark, sf001)
    batch = sensors.motion_batch(spark, sf001)
    assert _rows(streamed, "line_no", "User", "gt", "event_time") == _rows(batch, "line_no", "User", "gt", "event_time")
    assert streamed.where(F.col("gt") == "null").count() > 0


def test_restart_neither_loses_nor_repeats(spark, odd):
    run = tempfile.mkdtemp(prefix="aerolith-restart-")
    src = tempfile.mkdtemp(prefix="aerolith-src-")
    lines = spark.read.parquet(f"{odd}/pulse_feed.parquet").orderBy("line_no").toPandas()
    half = len(lines) // 2
    lines.iloc[:half].to_parquet(f"{src}/pulse_feed.parquet")
    sensors.ingest_pulse(spark, src, f"{run}/out", f"{run}/ck")
    first = spark.read.parquet(f"{run}/out").count()
    # A second file of the same feed arrives; the restarted stream reads only it.
    lines.iloc[half:].to_parquet(f"{src}/pulse_feed-0002.parquet")
    sensors.ingest_pulse(spark, src, f"{run}/out", f"{run}/ck")
    again = spark.read.parquet(f"{run}/out")
    expected = sensors.pulse_batch(spark, odd).count()
    assert 0 < first < expected
    assert again.count() == expected
    assert again.select("line_no").distinct().count() == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_error_counts_law(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {(r.stage, r.error): r.records for r in sensors.motion_error_counts(spark, sf001).collect()}
    total = spark.read.parquet(f"{sf001}/motion_feed.parquet").count()
    assert sum(v for (stage, _), v in got.items() if stage == "raw") == total
    assert ("clean", True) not in got
    assert got[("clean", False)] == sensors.motion_batch(spark, sf001).count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_complete_and_update_agree(spark, request, which):
    sf001 = request.getfixturevalue(which)
    full = _rows(sensors.activity_counts_stream(spark, sf001), "gt", "records")
    updates = _rows(sensors.activity_count_updates(spark, sf001), "gt", "records")
    batch = _rows(sensors.motion_batch(spark, sf001).groupBy("gt").count(), "gt", "count")
    assert full == updates == batch


def _events(spark, seconds):
    # Made-up accelerometer records at the given seconds.
    base = 1_700_000_000
    rows = [(i + 1, json.dumps({"Arrival_Time": (base + s) * 10**9, "Creation_Time": (base + s) * 10**9,
                                "Device": "d", "Index": i + 1, "Model": "m", "User": "u", "gt": "walk",
                                "x": 0.1, "y": 0.2, "z": 0.3})) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "line_no long, value string"), base


def test_window_examples(spark):
    lines, base = _events(spark, [0, 4, 5])
    clean = sensors.clean_motion(sensors.decode_motion(lines))
    from aerolith.operators.aggregates import window_counts
    # Windows are aligned to the epoch; base is a multiple of 5 seconds.
    t = lambda s: dt.datetime.fromtimestamp(base + s, dt.timezone.utc).replace(tzinfo=None)
    tumbling = _rows(window_counts(clean, "event_time", "5 seconds"), "window_start", "records")
    assert tumbling == [(t(0), 2), (t(5), 1)]
    sliding = _rows(window_counts(clean, "event_time", "10 seconds", "5 seconds"), "window_start", "records")
    assert sliding == [(t(-5), 2), (t(0), 3), (t(5), 1)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_window_jobs_equal_batch(spark, request, which):
    sf001 = request.getfixturevalue(which)
    from aerolith.operators.aggregates import window_counts
    batch = sensors.motion_batch(spark, sf001)
    assert _rows(sensors.motion_tumbling_counts(spark, sf001), "window_start", "records") == \
        _rows(window_counts(batch, "event_time", "5 seconds"), "window_start", "records")
    assert _rows(sensors.motion_sliding_counts(spark, sf001), "window_start", "records") == \
        _rows(window_counts(batch, "event_time", "10 seconds", "5 seconds"), "window_start", "records")


def test_late_windows_within_bounds(spark, sf001):
    got = {r.window_start: r.records for r in sensors.late_window_counts(spark, sf001).collect()}
    batch = sensors.motion_batch(spark, sf001).orderBy("line_no").select("line_no", "event_time").toPandas()
    times = pd.to_datetime(batch["event_time"])
    prior_max = times.cummax().shift(1)
    delay = pd.Timedelta(minutes=10)
    on_time = prior_max.isna() | (times >= prior_max - delay)
    start = times.dt.floor("5min")
    all_counts = start.value_counts()
    on_counts = start[on_time].value_counts()
    horizon = times.max() - delay
    for s, n_on in on_counts.items():
        if s + pd.Timedelta(minutes=5) <= horizon:
            assert s.to_pydatetime() in got
    for s, n in got.items():
        assert on_counts.get(pd.Timestamp(s), 0) <= n <= all_counts.get(pd.Timestamp(s), 0)
    assert len(got) == len(set(got))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_union_law(spark, request, which):
    sf001 = request.getfixturevalue(which)
    union = sensors.readings_union(spark, sf001)
    assert union.count() == sensors.motion_batch(spark, sf001).count() + sensors.pulse_batch(spark, sf001).count()
    assert union.where((F.col("source") == "pulse") & F.col("gt").isNotNull()).count() == 0


def test_wearer_dimension_rules(spark, scratch):
    # Invented names for the test.
    raw = spark.createDataFrame([
        ("w1", " Zoé ", "Martin", 1980), ("w1", "zoé", "Martin ", None), ("w2", "Ann", None, 1990),
        ("w2", "Ann", "Bell", None), ("w3", "Bo", "Li", 2001)], "user_code string, first_name string, "
        "last_name string, birth_year int")
    got = {r.user_code: (r.first_name, r.last_name, r.birth_year) for r in sensors.wearer_dimension(raw).collect()}
    assert got == {"w1": ("Zoé", "Martin", 1980), "w2": ("Ann", "Bell", None), "w3": ("Bo", "Li", 2001)}
    path = f"{scratch}/wearers.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("user_code;first_name;last_name;birth_year\nw9; Émile ;Roy;1970\n")
    dim = sensors.wearer_dimension(sensors.read_wearer_csv(spark, path)).collect()
    assert [(r.user_code, r.first_name, r.last_name, r.birth_year) for r in dim] == [("w9", "Émile", "Roy", 1970)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_join_orders_agree(spark, request, which):
    sf001 = request.getfixturevalue(which)
    a = _rows(sensors.wearer_reading_counts(spark, sf001), "user_code", "first_name", "last_name", "readings")
    b = _rows(sensors.reading_counts_then_names(spark, sf001), "user_code", "first_name", "last_name", "readings")
    assert a == b
    dim_codes = {r.user_code for r in sensors.wearer_dimension_load(spark, sf001).collect()}
    assert len(dim_codes) == sensors.wearer_dimension_load(spark, sf001).count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pairs_law(spark, request, which):
    sf001 = request.getfixturevalue(which)
    pairs = sensors.motion_pulse_pairs(spark, sf001)
    m = sensors.motion_batch(spark, sf001).groupBy("User").count().withColumnRenamed("count", "m")
    p = sensors.pulse_batch(spark, sf001).groupBy("User").count().withColumnRenamed("count", "p")
    expected = m.join(p, "User").select(F.sum(F.col("m") * F.col("p"))).collect()[0][0]
    assert pairs.count() == expected


def test_running_median_example_and_job(spark, sf001):
    # Made-up heart-rate records with rates 5, 15, 1, 3.
    lines = spark.createDataFrame([(i + 1, json.dumps({
        "Arrival_Time": 10**18 + i, "Creation_Time": 10**18 + i, "Device": "d", "Index": i, "Model": "m",
        "User": "u", "bpm": b})) for i, b in enumerate([5, 15, 1, 3])], "line_no long, value string")
    clean = sensors.clean_pulse(sensors.decode_pulse(lines))
    row = clean.groupBy("User").agg(F.percentile(F.col("bpm").cast("double"), 0.5).alias("m")).collect()[0]
    assert row.m == 4.0
    got = {r.User: (r.readings, r.median_bpm) for r in sensors.pulse_running_median(spark, sf001).collect()}
    pdf = sensors.pulse_batch(spark, sf001).select("User", "bpm").toPandas()
    for user, grp in pdf.groupby("User"):
        assert got[user] == (len(grp), pytest.approx(float(grp["bpm"].median())))


def _brute_alerts(pdf):
    out = set()
    pdf = pdf.assign(band=pdf["bpm"] // 20).sort_values(["User", "event_time", "line_no"])
    for _, grp in pdf.groupby("User"):
        bands, lines = grp["band"].tolist(), grp["line_no"].tolist()
        for i in range(2, len(bands)):
            if bands[i - 2:i + 1] == [5, 6, 3]:
                out.add(lines[i])
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sequence_alerts_match_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {r.line_no for r in sensors.pulse_sequence_alerts(spark, sf001).collect()}
    expected = _brute_alerts(sensors.pulse_batch(spark, sf001).select("User", "event_time", "line_no", "bpm").toPandas())
    assert got == expected


def test_sequence_alert_out_of_order(spark, scratch):
    from aerolith.streaming.sequences import sequence_alerts
    schema = "User string, event_time timestamp, line_no long, band int"
    # Made-up band readings for one wearer.
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    # (time, band) arriving (2, 6), (1, 5), (3, 3), then a far-future end marker.
    rows = [("u", t0 + dt.timedelta(seconds=2), 1, 6), ("u", t0 + dt.timedelta(seconds=1), 2, 5),
            ("u", t0 + dt.timedelta(seconds=3), 3, 3), (None, dt.datetime(2200, 1, 1), None, None)]
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(f"{scratch}/in/{i}")
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(f"{scratch}/in")
    sdf = sequence_alerts(src, "User", "event_time", "line_no", "band", [5, 6, 3], "1 minute")
    runner.start_append(sdf, f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert [(r.User, r.line_no) for r in got] == [("u", 3)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_against_batch(spark, request, which):
    sf001 = request.getfixturevalue(which)
    prof = {r.user_code: r for r in sensors.wearer_activity_profile(spark, sf001).collect()}
    motion = sensors.motion_batch(spark, sf001).select("User", "gt").toPandas()
    for user, grp in list(motion.groupby("User"))[:50]:
        if user not in prof:
            continue
        counts = grp["gt"].value_counts()
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        r = prof[user]
        assert (r.motion_readings, r.activities, r.top_activity) == (len(grp), grp["gt"].nunique(), top)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stairs_and_cube(spark, request, which):
    sf001 = request.getfixturevalue(which)
    stairs = sensors.stairs_readings(spark, sf001)
    assert stairs.where(~F.col("gt").contains("stairs")).count() == 0
    cube = {(r.gt, r.Model, r.level): r.records for r in sensors.activity_model_cube(spark, sf001).collect()}
    total = sensors.motion_batch(spark, sf001).count()
    assert cube[(None, None, 3)] == total
    assert sum(v for (g, m, lv), v in cube.items() if lv == 0) == total


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_activity_sessions_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = sorted((r.User, r.session_start, r.session_end, r.records)
                 for r in sensors.wearer_activity_sessions(spark, sf001).collect())
    pdf = sensors.motion_batch(spark, sf001).select("User", "event_time").toPandas().sort_values(["User", "event_time"])
    expected = []
    for user, grp in pdf.groupby("User"):
        times = list(grp["event_time"])
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 300:
                expected.append((user, start.to_pydatetime(), prev.to_pydatetime(), n))
                start, n = t, 0
            prev = t
            n += 1
        expected.append((user, start.to_pydatetime(), prev.to_pydatetime(), n))
    assert got == sorted(expected)


def _split_feed(spark, folder, name, parts, dest):
    lines = spark.read.parquet(f"{folder}/{name}.parquet").orderBy("line_no").toPandas()
    step = -(-len(lines) // parts)
    chunks = [lines.iloc[i:i + step] for i in range(0, len(lines), step)]
    return chunks, (lambda i: chunks[i].to_parquet(f"{dest}/{name}.parquet" if i == 0 else f"{dest}/{name}-{i:04d}.parquet"))


def test_updates_over_batches_and_restart(spark, odd):
    src = tempfile.mkdtemp(prefix="aerolith-feed-")
    run = tempfile.mkdtemp(prefix="aerolith-upd-")
    chunks, write = _split_feed(spark, odd, "pulse_feed", 3, src)
    write(0)
    write(1)
    runner.start_update(sensors.running_median_query(spark, src, files_per_trigger=1), f"{run}/out", f"{run}/ck")
    assert runner.path_exists(spark, f"{run}/out/epoch=1")
    write(2)
    runner.start_update(sensors.running_median_query(spark, src, files_per_trigger=1), f"{run}/out", f"{run}/ck")
    got = {r.User: (r.readings, r.median_bpm) for r in runner.latest_per_key(spark, f"{run}/out", ["User"]).collect()}
    pdf = sensors.pulse_batch(spark, odd).select("User", "bpm").toPandas()
    expected = {u: (len(g), float(g["bpm"].median())) for u, g in pdf.groupby("User")}
    assert got.keys() == expected.keys()
    for u, (n, m) in expected.items():
        assert got[u][0] == n and got[u][1] == pytest.approx(m)


def test_bounded_pairs_match_batch(spark, sf001):
    sdf = sensors.pairs_query(spark, sf001, within="1 hour")
    got = runner.drain_append(spark, "bounded_pairs_test", sdf)
    m = sensors.motion_batch(spark, sf001).select("User", F.col("event_time").alias("mt"))
    p = sensors.pulse_batch(spark, sf001).select(F.col("User").alias("pu"), F.col("event_time").alias("pt"))
    within = (F.col("User") == F.col("pu")) & (F.abs(F.unix_micros("pt") - F.unix_micros("mt")) <= 3600 * 10**6)
    assert got.count() == m.join(p, within).count() > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_session_stream_agrees_with_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    streamed = {tuple(r) for r in sensors.wearer_session_stream(spark, folder).collect()}
    batch = {tuple(r) for r in sensors.wearer_activity_sessions(spark, folder).collect()}
    assert streamed and streamed <= batch
    latest = max(r[2] for r in batch)
    horizon = latest - dt.timedelta(minutes=30 + 5)
    closed = {r for r in batch if r[2] < horizon}
    assert closed <= streamed
