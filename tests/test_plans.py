"""Plan checks: projections and filters reach the Parquet scan, no job uses
a row-at-a-time Python UDF, and single-partition steps appear only where the
data there is bounded (final merges of global aggregates, calendar-sized or
range-count-sized tables)."""

from __future__ import annotations

import pytest

from aerolith.plans import changes, flights, quotes, sensors


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(flights.top_destinations_2018(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2018)" in plan
    assert "ReadSchema: struct<segment_id:bigint,year:int,dest:string,passengers:double>" in plan
    plan = _plan(flights.carrier_longest_route_2000(spark, sf001))
    assert "EqualTo(year,2000)" in plan and "loaded_at" not in plan


BATCH_JOBS = [
    (flights, "monthly_flight_counts"), (flights, "carrier_overconfidence"), (flights, "route_top_k_per_year"),
    (flights, "carrier_year_summary"), (flights, "segment_departure_gap"), (flights, "payload_ols_by_carrier"),
    (flights, "carrier_exact_median_payload"), (flights, "carrier_sliding_passenger_sum"),
    (flights, "rolling_payload_regression"), (flights, "carrier_running_median_passengers"),
    (flights, "bootstrap_mean_interval"), (sensors, "wearer_activity_profile"), (sensors, "wearer_activity_sessions"),
    (changes, "bot_share_by_wiki_hour"), (changes, "change_edit_bursts"), (quotes, "quote_word_frequencies"),
    (quotes, "quote_tokens"), (quotes, "speaker_vocabulary"), (flights, "carrier_route_concentration"), (flights, "carrier_distance_load_factor"),
]

# Jobs whose plans legitimately hold a single-partition step, and why.
BOUNDED_SINGLE_PARTITION = {
    "rolling_payload_regression": "window over the per-range count table",
    "bootstrap_mean_interval": "final merge of one-row aggregates",
}


@pytest.mark.parametrize("module,name", BATCH_JOBS)
def test_no_row_udf_and_no_unbounded_single_task(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, name
