"""Loads that go on from earlier ones, user-written reduces, joins to the
latest earlier row, typical words and price comparisons."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.operators.aggregates import reduce_by_key
from aerolith.plans import changes, flights, prices, quotes, sensors
from aerolith.sources.tables import read_table
from conftest import assert_same_rows


@pytest.mark.parametrize("module,name", [(flights, "flight_incremental_load"), (flights, "route_service_runs"),
                                         (changes, "wiki_users_per_minute")])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, module, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(module, name)(spark, folder), getattr(module, f"{name.upper()}_SQL"), folder)


def test_load_goes_on_where_it_stopped(spark, sf0001, scratch):
    arrivals = read_table(spark, sf0001, "flight_segments")
    store = f"{scratch}/store"
    middle = arrivals.agg(F.expr("percentile_approx(loaded_at, 0.5)")).head()[0].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    flights.add_arrivals(spark, arrivals.where(F.col("loaded_at") < F.lit(middle)), store)
    for _ in range(2):
        got = flights.flight_incremental_load(spark, sf0001, store)
        assert_same_rows(got, flights.FLIGHT_INCREMENTAL_LOAD_SQL, sf0001)


def test_reduce_takes_tuples_and_null_keys(spark):
    rows = [("a", 1), ("b", 5), (None, 2), ("a", 7), (None, 3)] * 40
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    got = reduce_by_key(df, lambda row: [((row[0],), (row[1], 1))], lambda a, b: (max(a[0], b[0]), a[1] + b[1]),
                        "k string", "top int, n long", held_keys=2)
    assert {tuple(r) for r in got.collect()} == {("a", 7, 80), ("b", 5, 40), (None, 3, 80)}
    assert reduce_by_key(df.limit(0), lambda row: [], lambda a, b: a, "k string", "n long").count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_pulse_labels_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    known: dict[str, list] = {}
    for r in sensors.motion_batch(spark, folder).collect():
        known.setdefault(r.User, []).append((r.event_time, r.line_no, r.gt))
    expected = Counter()
    for r in sensors.pulse_batch(spark, folder).collect():
        found = max((m for m in known.get(r.User, []) if m[0] <= r.event_time), default=(None, None, None))
        expected[r.line_no, r.User, r.bpm, r.event_time, found[2], found[0]] += 1
    assert Counter(tuple(r) for r in sensors.pulse_activity_labels(spark, folder).collect()) == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_signature_words_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    words = quotes.with_text(spark, folder).where("character IS NOT NULL").select(
        "character", F.explode(quotes.letter_words("quote")).alias("word")).collect()
    pairs, said, used = Counter(map(tuple, words)), Counter(r.character for r in words), Counter(r.word for r in words)
    scores: dict[str, list] = {}
    for (who, word), a in pairs.items():
        b, c, d = used[word] - a, said[who], len(words) - said[who]
        if a * (c + d) > c * (a + b):
            e, f = c * (a + b) / (c + d), d * (a + b) / (c + d)
            scores.setdefault(who, []).append((-2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), word, a))
    got: dict[str, list] = {}
    for r in quotes.speaker_signature_words(spark, folder).orderBy("character", "rank").collect():
        got.setdefault(r.character, []).append((r.word, r.occurrences, r.score))
    assert got.keys() == scores.keys()
    for who, rows in scores.items():
        assert [s for _, _, s in got[who]] == pytest.approx([-s for s, _, _ in sorted(rows)[:10]])
        assert all(pairs[who, word] == a for word, a, _ in got[who])


def test_price_comparison(spark):
    listed = spark.createDataFrame([
        (1, "p", "a", 2, Decimal(4), Decimal("0.1"), "USD", "hour"), (2, "q", "b", 1, Decimal(0), Decimal("36.5"), "USD", "month"),
        (3, "q", "c", None, Decimal(2), Decimal("0.1"), "EUR", "hour"), (4, "q", "d", 1, None, Decimal("0.1"), "EUR", "hour"),
        (5, "q", "e", None, None, Decimal("0.1"), "EUR", "hour"), (6, "q", "f", 1, Decimal(1), None, None, None)],
        "row_id long, provider string, instance string, vcpu int, memory_gib decimal(18,6), price decimal(18,6), currency string, period string")
    got = {r.row_id: (r.usd_per_vcpu_hour, r.usd_per_gib_hour, r.rank) for r in prices.compare_prices(listed, 1.2).collect()}
    assert got.keys() == {1, 2, 3, 4}
    assert got[1] == pytest.approx((0.05, 0.025, 1)) and got[2][0] == pytest.approx(0.05) and got[2][1:] == (None, 1)
    assert got[3] == (None, pytest.approx(0.06), None) and got[4] == (pytest.approx(0.12), None, 3)


def test_prices_of_the_sheets(spark, sf0001):
    rows = prices.price_per_vcpu_hour(spark, sf0001).collect()
    assert rows and {r.rank for r in rows if r.rank} and len({r.row_id for r in rows}) == len(rows)


def test_online_prediction_brute_force_and_resumed(spark, sf0001, scratch):
    arrivals = read_table(spark, sf0001, "flight_segments")
    rows = arrivals.distinct().dropna(subset=[*flights.REGRESSORS, "payload"]).collect()
    x = np.array([[1.0, *(r[c] for c in flights.REGRESSORS)] for r in rows])
    y = np.array([r.payload for r in rows])
    months = np.array([r.loaded_at.date().replace(day=1) for r in rows])
    whole = {r.batch: r for r in flights.payload_online_prediction(spark, sf0001).collect()}
    assert set(whole) == set(months)
    for month, got in whole.items():
        before, own = months < month, months == month
        assert (got.learned_from, got.predicted) == (before.sum(), own.sum())
        model, _, rank, _ = np.linalg.lstsq(x[before], y[before]) if before.any() else (None, None, 0, None)
        if rank == 6:
            assert got.rmse == pytest.approx(float(np.sqrt(np.mean((y[own] - x[own] @ model) ** 2))), rel=1e-5, abs=1e-6)
        else:
            assert got.rmse is None
    middle = sorted(whole)[len(whole) // 2]
    flights.learn_arrivals(spark, arrivals.where(F.col("loaded_at") < F.lit(middle)), f"{scratch}/models")
    for _ in range(2):
        for r in flights.payload_online_prediction(spark, sf0001, f"{scratch}/models").collect():
            assert r.learned_from == whole[r.batch].learned_from and r.rmse == pytest.approx(whole[r.batch].rmse)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_state_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    low = lambda v: (v is not None, v)
    pages: dict[tuple, dict] = {}
    for r in changes.decode_changes(read_table(spark, folder, "change_feed")).collect():
        if r.type in ("edit", "new") and r.wiki is not None and r.title is not None:
            own = pages.setdefault((r.wiki, r.title), {})
            own[("id", r.id) if r.id is not None else ("seq", r.seq)] = (
                (low(r.timestamp), low(r.id)), r.ts, r.user, r.length and r.length.new)
    expected = {page: (len(own), *max(own.values(), key=lambda v: v[0])[1:]) for page, own in pages.items()}
    got = {(r.wiki, r.title): tuple(r)[2:] for r in changes.page_current_state(spark, folder).collect()}
    assert got == expected


def test_empty_tables_give_empty_results(spark, sf0001, scratch):
    for name in ("flight_segments", "change_feed"):
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (flights.flight_incremental_load, flights.payload_online_prediction, flights.route_service_runs,
                changes.page_current_state, changes.wiki_users_per_minute):
        assert job(spark, scratch).count() == 0


def test_wearer_pairs_are_not_stored(spark, sf001):
    pairs = sensors.motion_pulse_pairs(spark, sf001)
    assert not any("pulse_line_no" in (names := spark.read.parquet(f).columns) and "motion_line_no" in names for f in pairs.inputFiles())
