"""Flight jobs against plain SQL over the same tables, plus bound and
brute-force checks for the jobs SQL cannot state exactly."""

from __future__ import annotations

import math

import numpy as np
import pytest

from aerolith.plans import flights
from conftest import assert_same_rows, duck

WITH_SQL = [
    "monthly_flight_counts", "monthly_passenger_sums", "year_month_crosstab", "flight_totals",
    "carrier_moment_fold", "carrier_year_summary", "segment_departure_gap", "carrier_overconfidence",
    "top_destinations_2018", "route_top_k_per_year", "longest_air_time_segment",
    "carrier_longest_route_2000", "carrier_passenger_moments", "flight_measures_long",
    "distance_range_shards", "cumulative_completion_product", "carrier_year_completion_product",
    "daily_passenger_moving_average", "segment_global_order", "carrier_sliding_passenger_sum",
    "exact_median_passengers", "lower_middle_order_statistic", "carrier_exact_median_payload",
    "passenger_log_likelihood_grid", "normal_density_grid", "carrier_distance_load_factor",
    "carrier_route_concentration",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    sql = getattr(flights, f"{name.upper()}_SQL")
    assert_same_rows(getattr(flights, name)(spark, folder), sql, folder)


def test_load_quarantines_and_reruns(spark, odd):
    first = flights.flight_segment_load(spark, odd).count()
    again = flights.flight_segment_load(spark, odd)
    assert again.count() == first
    assert again.columns[-1] == "flight_date"
    con = duck(odd)
    total = con.execute("SELECT count(*) FROM flight_segments").fetchone()[0]
    assert_same_rows(again, flights.FLIGHT_SEGMENT_LOAD_SQL, odd)
    assert first <= total


def test_db_import_is_a_sub_multiset(spark, sf001):
    got = flights.flight_db_import(spark, sf001, n=500).collect()
    assert len(got) == 500
    con = duck(sf001)
    src = {tuple(r) for r in con.execute(
        "SELECT year, month, day, carrier, passengers, seats, freight, mail, distance, payload FROM flight_segments"
    ).fetchall()}
    assert all(tuple(r) in src for r in got)


def test_db_import_missing_table(spark):
    from aerolith.sources import catalog
    with pytest.raises(catalog.MissingTableError):
        catalog.import_rows(spark, "no_such_table_here", ["a"], 1)


def _passengers(folder):
    con = duck(folder)
    return np.array([r[0] for r in con.execute(
        "SELECT passengers FROM (SELECT DISTINCT segment_id, passengers FROM flight_segments) "
        "WHERE passengers IS NOT NULL").fetchall()])


def test_approx_median_rank_bound(spark, sf001):
    row = flights.approx_passenger_median(spark, sf001).collect()[0]
    values = np.sort(_passengers(sf001))
    n = len(values)
    lo_rank = np.searchsorted(values, row.value, "left") + 1
    hi_rank = np.searchsorted(values, row.value, "right")
    assert row.value in set(values)
    e = 1e-5
    assert hi_rank >= math.floor((0.5 - e) * n) and lo_rank <= math.ceil((0.5 + e) * n)


def test_median_methods(spark, sf001):
    got = {r.method: (r.value, r.gap) for r in flights.median_method_comparison(spark, sf001).collect()}
    values = np.sort(_passengers(sf001))
    exact = float(np.median(values))
    assert got["exact"][0] == pytest.approx(exact)
    assert got["distributed"][0] == pytest.approx(exact)
    assert got["order_statistic"][0] == values[len(values) // 2 - 1]
    assert set(got) == {"exact", "approximate", "order_statistic", "distributed"}


def test_running_median_brute_force(spark, odd):
    got = {r.segment_id: r.running_median for r in
           flights.carrier_running_median_passengers(spark, odd, block_rows=7).collect()}
    con = duck(odd)
    rows = con.execute("SELECT DISTINCT segment_id, carrier, year, month, day, passengers FROM flight_segments "
                       "WHERE passengers IS NOT NULL ORDER BY carrier, year, month, day, segment_id").fetchall()
    seen: dict = {}
    for sid, carrier, *_rest, p in rows:
        seen.setdefault(carrier, []).append(p)
        assert got[sid] == pytest.approx(float(np.median(seen[carrier])))
    assert len(got) == len(rows)


def test_sliding_sum_small_blocks(spark, odd):
    assert_same_rows(flights.carrier_sliding_passenger_sum(spark, odd, block_rows=13),
                     flights.CARRIER_SLIDING_PASSENGER_SUM_SQL, odd)


def _ols(X, y):
    A = np.column_stack([np.ones(len(X)), X])
    if np.linalg.matrix_rank(A) < A.shape[1]:
        return None
    return np.linalg.lstsq(A, y, rcond=None)[0]


def test_rolling_regression_against_lstsq(spark, sf001):
    width = 60
    got = {r.segment_id: r for r in
           flights.rolling_payload_regression(spark, sf001, width=width, block_rows=500).collect()}
    con = duck(sf001)
    rows = np.array(con.execute(
        "SELECT DISTINCT segment_id, year, month, day, payload, seats, passengers, freight, mail, distance "
        "FROM flight_segments WHERE payload IS NOT NULL AND seats IS NOT NULL AND passengers IS NOT NULL "
        "AND freight IS NOT NULL AND mail IS NOT NULL AND distance IS NOT NULL "
        "ORDER BY year, month, day, segment_id").fetchall(), dtype=float)
    assert len(got) == len(rows) - width + 1
    for end in range(width - 1, len(rows), 97):
        win = rows[end - width + 1:end + 1]
        ref = _ols(win[:, 5:], win[:, 4])
        r = got[int(rows[end, 0])]
        vals = [r.intercept, r.b_seats, r.b_passengers, r.b_freight, r.b_mail, r.b_distance]
        if ref is None:
            assert all(v is None for v in vals)
        else:
            assert np.allclose(vals, ref, rtol=1e-5, atol=1e-5 * max(1.0, abs(ref).max()))


def test_rolling_regression_singular_window(spark):
    from aerolith.operators.rolling import rolling_ols
    xs = [1, 2, 3, 3, 3]
    df = spark.createDataFrame([(i, float(x), 1.0 + 2.0 * x) for i, x in enumerate(xs)], "id long, x double, y double")
    got = sorted(rolling_ols(df, ["id"], "y", ["x"], ["b"], "id", 3, block_rows=3).collect())
    assert [(r.id, None if r.b is None else round(r.b, 9)) for r in got] == [(2, 2.0), (3, 2.0), (4, None)]
    assert round(got[0].intercept, 9) == 1.0


def test_payload_ols_by_carrier(spark, sf001):
    got = {r.carrier: r for r in flights.payload_ols_by_carrier(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        "SELECT DISTINCT segment_id, carrier, payload, seats, passengers, freight, mail, distance FROM flight_segments "
        "WHERE payload IS NOT NULL AND seats IS NOT NULL AND passengers IS NOT NULL "
        "AND freight IS NOT NULL AND mail IS NOT NULL AND distance IS NOT NULL").fetchall()
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r[2:])
    assert set(got) == set(by)
    for carrier, data in by.items():
        arr = np.array(data, dtype=float)
        ref = _ols(arr[:, 1:], arr[:, 0])
        g = got[carrier]
        assert g.n == len(arr)
        vals = [g.intercept, g.b_seats, g.b_passengers, g.b_freight, g.b_mail, g.b_distance]
        if ref is None:
            assert all(v is None for v in vals)
        else:
            assert np.allclose(vals, ref, rtol=1e-4, atol=1e-4 * max(1.0, abs(ref).max()))


def test_moment_merge_law(spark):
    from aerolith.operators import aggregates as agg
    data = [2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0]
    a = spark.createDataFrame([("c", v) for v in data[:3]], "carrier string, p double")
    b = spark.createDataFrame([("c", v) for v in data[3:]], "carrier string, p double")
    merged = agg.finalize_moments(agg.merge_moment_summaries(
        [agg.moment_summary(a, ["carrier"], "p"), agg.moment_summary(b, ["carrier"], "p")], ["carrier"]),
        ["carrier"]).collect()[0]
    assert merged.n == 8 and merged.mean == pytest.approx(5.0)
    assert merged.var_pop == pytest.approx(4.0) and merged.var_samp == pytest.approx(32 / 7)


def test_overconfidence_example(spark):
    from aerolith.functions.columns import relative_gap
    df = spark.createDataFrame([("x", 3.0, 2.0), ("x", 1.0, 0.0), ("x", 2.0, 4.0)], "c string, s double, p double")
    assert [r.g for r in df.select(relative_gap("s", "p").alias("g")).collect()] == [0.5, None, -0.5]


def test_samples(spark, sf001):
    con = duck(sf001)
    n_all = con.execute("SELECT count(DISTINCT segment_id) FROM flight_segments").fetchone()[0]
    s1 = flights.bernoulli_segment_sample(spark, sf001).collect()
    s2 = flights.bernoulli_segment_sample(spark, sf001).collect()
    assert sorted(r.segment_id for r in s1) == sorted(r.segment_id for r in s2)
    f = 0.001
    assert abs(len(s1) - f * n_all) <= 4 * math.sqrt(f * (1 - f) * n_all) + 1
    u = flights.uniform_segment_sample(spark, sf001).collect()
    assert len(u) == min(1000, n_all) and len({r.segment_id for r in u}) == len(u)
    other = flights.uniform_segment_sample(spark, sf001, seed=7).collect()
    assert {r.segment_id for r in other} != {r.segment_id for r in u}


def test_sampling_precision_and_bootstrap(spark, sf001):
    values = _passengers(sf001)
    curve = flights.sampling_precision_curve(spark, sf001).collect()
    assert [r.k for r in sorted(curve)] == list(range(1, 11))
    for r in curve:
        assert r.size == min(40 * 2 ** r.k, len(values))
        assert abs(r.mean - values.mean()) <= 5 * r.se
        assert r.se == pytest.approx(r.sd / math.sqrt(r.size))
    b = flights.bootstrap_mean_interval(spark, sf001).collect()[0]
    h = 1.96 * values.std(ddof=1) / math.sqrt(len(values))
    assert b.n == len(values) and b.replicates == 200
    assert b.mean == pytest.approx(values.mean())
    assert abs(b.lower - (b.mean - h)) <= 0.4 * h and abs(b.upper - (b.mean + h)) <= 0.4 * h


def test_exact_quantile_narrowing(spark):
    """Tiny sketch accuracy and bracket limit force the histogram rounds."""
    from aerolith.operators.quantiles import exact_quantile_by_group
    rng = np.random.default_rng(3)
    vals = rng.normal(20, 20, 4001)
    df = spark.createDataFrame([("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)], "g string, v double")
    got = {r.g: r.value for r in exact_quantile_by_group(df, "v", ["g"], accuracy=10, max_bracket_rows=50).collect()}
    for g in ("a", "b"):
        sel = np.array([v for i, v in enumerate(vals) if ("a" if i % 3 else "b") == g])
        assert got[g] == pytest.approx(float(np.median(sel)))


def test_quantile_examples(spark):
    from aerolith.operators.quantiles import exact_quantile_by_group, lower_middle_ranks
    for data, median, lower in (([1, 2, 3, 4], 2.5, 2.0), ([1, 2, 3, 4, 5], 3.0, 2.0)):
        df = spark.createDataFrame([(float(v),) for v in data], "v double")
        assert exact_quantile_by_group(df, "v").collect()[0].value == median
        assert exact_quantile_by_group(df, "v", ranks=lower_middle_ranks).collect()[0].value == lower
    single = spark.createDataFrame([(1.0,)], "v double")
    assert exact_quantile_by_group(single, "v", ranks=lower_middle_ranks).count() == 0


def test_load_fails_on_type_mismatch(spark, scratch):
    # A made-up export whose year column arrived as text.
    bad = spark.createDataFrame([(1, "2001", 1, 1, "AA", "X", "Y")],
                                "segment_id long, year string, month int, day int, carrier string, origin string, dest string")
    bad.write.parquet(f"{scratch}/src")
    with pytest.raises(Exception):
        flights.load_segments(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/quarantine").count()


def test_load_keeps_codes_and_quarantines(spark, scratch):
    from aerolith.sources.tables import FLIGHT_SEGMENT_SCHEMA
    rows = [(1, 2001, 2, 29, " aa", "X", "Y"), (2, 2000, 2, 29, "BB", "X", "Y"), (3, 2000, 13, 1, "CC", "X", "Y"),
            (4, 2000, 1, 1, None, "X", "Y"), (None, 2000, 1, 2, "DD", "X", "Y"), (2, 2000, 2, 29, "BB", "X", "Y")]
    full = [r + (None,) * 9 + (None,) for r in rows]
    spark.createDataFrame(full, FLIGHT_SEGMENT_SCHEMA).write.parquet(f"{scratch}/src")
    table = flights.load_segments(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/quarantine")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert sorted(r.segment_id for r in table.collect()) == [2, 2]
    assert table.count() + quarantine.count() == len(rows)
    assert {r.reason for r in quarantine.collect()} == {"invalid date", "missing carrier", "missing segment_id"}


def test_rolling_regression_full_width(spark, sf001):
    got = {r.segment_id: r for r in flights.rolling_payload_regression(spark, sf001).collect()}
    con = duck(sf001)
    rows = np.array(con.execute(
        "SELECT DISTINCT segment_id, year, month, day, payload, seats, passengers, freight, mail, distance "
        "FROM flight_segments WHERE payload IS NOT NULL AND seats IS NOT NULL AND passengers IS NOT NULL "
        "AND freight IS NOT NULL AND mail IS NOT NULL AND distance IS NOT NULL "
        "ORDER BY year, month, day, segment_id").fetchall(), dtype=float)
    width = 1000
    assert len(got) == max(0, len(rows) - width + 1)
    for end in list(range(width - 1, len(rows), 613)) + [len(rows) - 1]:
        win = rows[end - width + 1:end + 1]
        ref = _ols(win[:, 5:], win[:, 4])
        r = got[int(rows[end, 0])]
        vals = [r.intercept, r.b_seats, r.b_passengers, r.b_freight, r.b_mail, r.b_distance]
        if ref is None:
            assert all(v is None for v in vals)
        else:
            assert np.allclose(vals, ref, rtol=1e-6, atol=1e-6 * max(1.0, abs(ref).max()))


def test_files_per_month_do_not_follow_the_input_files(spark, sf0001, scratch):
    from pathlib import Path

    from aerolith.sources.tables import read_table
    read_table(spark, sf0001, "flight_segments").repartition(20).write.parquet(f"{scratch}/many")
    flights.load_segments(spark, f"{scratch}/many", f"{scratch}/table", f"{scratch}/rejected")
    months = [len(list(m.glob("*.parquet"))) for m in Path(scratch, "table").glob("year=*/month=*")]
    assert months and max(months) <= 2
