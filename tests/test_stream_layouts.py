"""Streams over tables in other layouts than one file, and mistyped JSON."""

import json

import pytest

from aerolith.functions.json import CHANGE_SCHEMA, decode_json
from aerolith.plans import sensors
from aerolith.sources.tables import read_table


@pytest.fixture(scope="module")
def in_parts(spark, tmp_path_factory, request):
    """The pulse and motion feeds as folders of part files."""
    source = request.getfixturevalue("sf0001")
    out = str(tmp_path_factory.mktemp("parts"))
    read_table(spark, source, "motion_feed").repartition(3).write.parquet(f"{out}/motion_feed.parquet")
    read_table(spark, source, "pulse_feed").repartitionByRange(150, "line_no").write.parquet(f"{out}/pulse_feed.parquet")
    return out


def test_folder_table_streams_all_rows(spark, sf0001, in_parts):
    got, expected = (sensors.motion_stream_clean(spark, folder).count() for folder in (in_parts, sf0001))
    assert got == expected > 0


def test_alerts_survive_many_micro_batches(spark, sf0001, in_parts):
    got, expected = (sorted(r.line_no for r in sensors.pulse_sequence_alerts(spark, folder, "30 days").collect())
                     for folder in (in_parts, sf0001))
    assert got == expected


def test_mistyped_fields_are_null(spark):
    # Made-up events with values of the wrong type.
    events = [{"id": 1, "title": 5, "user": {"a": 1}, "bot": "yes", "wiki": "frwiki"}, {"timestamp": "x"}, {"title": "t", "bot": True}, {}]
    lines = [json.dumps(e) for e in events] + ['{"title": "cut', "[1]", "7", "", None]
    got = decode_json(spark.createDataFrame([(x,) for x in lines], "value string"), CHANGE_SCHEMA).collect()
    kinds = {"id": int, "type": str, "title": str, "user": str, "bot": bool, "timestamp": int, "wiki": str}
    for row, event in zip(got, events + [{}] * 5):
        assert {k: row[k] for k in kinds} == {k: event.get(k) if type(event.get(k)) is kind else None for k, kind in kinds.items()}
    assert [r.parsed for r in got] == [True] * 4 + [False] * 5
