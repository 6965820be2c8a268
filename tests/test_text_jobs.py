"""Quote, page, change-feed and price jobs: hand-computed cases, SQL
comparisons and brute-force checks written in plain Python."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aerolith.functions.html import extract_blocks
from aerolith.plans import changes, prices, quotes
from conftest import assert_same_rows, duck

WITH_SQL = [
    (quotes, "speaker_token_counts_stream"), (quotes, "quote_tokens"), (quotes, "quote_text_length"),
    (quotes, "quote_letter_classes"), (quotes, "feed_line_census"), (changes, "bot_share_by_wiki_hour"),
    (changes, "change_edit_bursts"),
]


@pytest.mark.parametrize("module,name", WITH_SQL)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, module, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(module, name)(spark, folder), getattr(module, f"{name.upper()}_SQL"), folder)


def test_token_and_letter_examples(spark):
    from aerolith.functions.text import space_tokens, token_count, vowel_count
    df = spark.createDataFrame([("a  b ",), ("",), ("Eau de",)], "t string")
    got = df.select(space_tokens("t").alias("tok"), token_count("t").alias("n"), vowel_count("t").alias("v")).collect()
    assert got[0].tok == ["a", "", "b", ""] and got[0].n == 4
    assert got[1].tok == [""] and got[1].n == 1
    assert got[2].v == 3 and len("Eau de") - got[2].v == 3


def _parsed_quotes(folder):
    con = duck(folder)
    out = []
    for (value,) in con.execute("SELECT value FROM quote_feed").fetchall():
        try:
            obj = json.loads(value)
        except (ValueError, TypeError):
            continue
        if isinstance(obj, dict):
            out.append(obj)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_word_frequencies_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {r.word: r.occurrences for r in quotes.quote_word_frequencies(spark, sf001).collect()}
    expected: dict[str, int] = {}
    for obj in _parsed_quotes(sf001):
        q = obj.get("quote")
        if q is None:
            continue
        for w in re.findall(r"[^\W\d_]+", q):
            expected[w.lower()] = expected.get(w.lower(), 0) + 1
    assert got == expected
    assert expected or which == "odd"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_letter_classes_law(spark, request, which):
    sf001 = request.getfixturevalue(which)
    lc = quotes.quote_letter_classes(spark, sf001).collect()[0]
    tl = quotes.quote_text_length(spark, sf001).collect()[0]
    assert lc.vowels + lc.others == tl.characters


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shuffle_export(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = quotes.quote_shuffle_export(spark, sf001)
    pairs = sorted((r.character or "", r.quote or "") for r in got.collect())
    expected = sorted((o.get("character") or "", o.get("quote") or "") for o in _parsed_quotes(sf001))
    assert pairs == expected
    again = [tuple(r) for r in quotes.quote_shuffle_export(spark, sf001).collect()]
    assert [tuple(r) for r in got.collect()] == again
    other = [tuple(r) for r in quotes.quote_shuffle_export(spark, sf001, seed=7).collect()]
    assert other != again


def test_html_blocks():
    # A made-up page for the test.
    page = ('<html><head><script>var t = \'<div class="citation">no</div>\';</script></head><body>'
            '<div class="citation"><i>Un&nbsp;deux</i> &amp; trois&#233;</div><div class="ref">src</div>'
            '<div class="citation">open block<div class="ref">r</div>'
            '<div class="other">x</div><div class="citation">last  one </div></body></html>')
    assert extract_blocks(page, "citation") == ["Un deux & troisé", "open block", "last  one "]
    assert extract_blocks("<p>nothing</p>", "citation") == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_extraction_job(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = quotes.quote_page_extraction(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/quote_pages.parquet").collect()
    expected = sorted((p.page_id, i, p.speaker_label, t) for p in pages
                      for i, t in enumerate(extract_blocks(p.html, "citation"), 1))
    assert sorted(tuple(r) for r in got.collect()) == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_change_feed_clean(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {r.seq: json.loads(r.change) for r in changes.change_feed_clean(spark, sf001).collect()}
    con = duck(sf001)
    expected = {}
    for seq, event, data in con.execute("SELECT seq, event, data FROM change_feed").fetchall():
        if event != "message":
            continue
        try:
            obj = json.loads(data)
        except ValueError:
            continue
        if isinstance(obj, dict):
            expected[seq] = {k: v for k, v in obj.items() if k not in ("meta", "revision", "length")}
    assert got == expected
    assert expected or which == "odd"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_change_log_and_counts(spark, request, which):
    sf001 = request.getfixturevalue(which)
    log = changes.change_log_stream(spark, sf001)
    per_wiki = {r.wiki: r.changes for r in changes.changes_per_wiki_stream(spark, sf001).collect()}
    assert sum(per_wiki.values()) == log.count()
    batch = changes.decode_changes(spark.read.parquet(f"{sf001}/change_feed.parquet"))
    assert log.count() == batch.count()
    rate = {r.window_start: r.edits for r in changes.frwiki_edit_rate(spark, sf001).collect()}
    fr = batch.where((F.col("wiki") == "frwiki") & (F.col("type") == "edit"))
    from aerolith.operators.aggregates import window_counts
    assert rate == {r.window_start: r.edits for r in
                    window_counts(fr, "ts", "1 hour", "5 minutes", count_col="edits").collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_watchlist(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = changes.watchlist_change_count(spark, sf001).collect()[0]
    titles = {r.title.strip() for r in spark.read.parquet(f"{sf001}/watched_pages.parquet").collect()}
    batch = changes.decode_changes(spark.read.parquet(f"{sf001}/change_feed.parquet")).select("title").collect()
    hits = [r.title for r in batch if r.title in titles]
    assert (got.changes, got.pages) == (len(hits), len(set(hits)))


def test_price_cells(spark):
    # Made-up price cells in the three published formats.
    rows = spark.createDataFrame([
        (1, "a", "i1", "8", "1,024 GiB", "EBS Only", "$0.0116 per Hour"),
        (2, "b", "i2", "4 vCores", "7 Go", "", "0,0619 € HT/heure"),
        (3, "c", "i3", "Variable", "3.50 GiB", "N/A", "$1,234.56/month"),
        (4, "b", "Header", "", "Tarifs dégressifs", "", ""),
        (5, "b", "i5", "2 vCores", "0,5 Go", "", "N/A"),
    ], "row_id long, provider string, instance string, vcpu string, memory string, storage string, price string")
    got = {r.row_id: tuple(r)[3:] for r in prices.normalize_prices(rows).collect()}
    d = Decimal
    assert got[1] == (8, d("1024.000000"), d("0.011600"), "USD", "hour")
    assert got[2] == (4, d("7.000000"), d("0.061900"), "EUR", "hour")
    assert got[3] == (None, d("3.500000"), d("1234.560000"), "USD", "month")
    assert got[4] == (None, None, None, None, None)
    assert got[5] == (2, d("0.500000"), None, None, None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_job_types(spark, request, which):
    sf001 = request.getfixturevalue(which)
    df = prices.price_sheet_normalize(spark, sf001)
    assert dict(df.dtypes)["memory_gib"] == "decimal(18,6)" and dict(df.dtypes)["vcpu"] == "int"
    assert df.count() == spark.read.parquet(f"{sf001}/price_rows.parquet").count()


def test_relay_restart_neither_loses_nor_repeats(spark, odd):
    import tempfile
    src = tempfile.mkdtemp(prefix="aerolith-changes-")
    run = tempfile.mkdtemp(prefix="aerolith-relay-")
    events = spark.read.parquet(f"{odd}/change_feed.parquet").orderBy("seq").toPandas()
    half = len(events) // 2
    events.iloc[:half].to_parquet(f"{src}/change_feed.parquet")
    changes.start_relay(changes.relay_query(spark, src), f"{run}/out", f"{run}/ck")
    events.iloc[half:].to_parquet(f"{src}/change_feed-0002.parquet")
    changes.start_relay(changes.relay_query(spark, src), f"{run}/out", f"{run}/ck")
    table = spark.read.parquet(f"{run}/out/table")
    lines = spark.read.text(f"{run}/out/lines")
    expected = changes.change_feed_clean(spark, odd)
    assert sorted(r.seq for r in table.collect()) == sorted(r.seq for r in expected.collect())
    assert lines.count() == table.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_edit_bursts_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.wiki, r.window_start): (r.edits, r.baseline) for r in
           changes.change_edit_bursts(spark, folder, min_edits=2, factor=1.5).collect()}
    edits = changes.decode_changes(spark.read.parquet(f"{folder}/change_feed.parquet")).where(F.col("type") == "edit")
    rows = edits.select("id", "wiki", F.unix_seconds("ts").alias("t")).collect()
    seen, counts = set(), {}
    for r in rows:
        if r.id is not None:
            if r.id in seen:
                continue
            seen.add(r.id)
        key = (r.wiki, r.t // 300 * 300)
        counts[key] = counts.get(key, 0) + 1
    import datetime as dt
    expected = {}
    for (wiki, start), n in counts.items():
        base = sum(c for (w2, s2), c in counts.items() if w2 == wiki and start - 3600 <= s2 < start) / 12.0
        if n >= 2 and n > 1.5 * base:
            expected[(wiki, dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None))] = (n, pytest.approx(base))
    assert got == expected
    assert expected or which == "odd"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_speaker_vocabulary_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.character: (r.tokens, r.distinct_words) for r in quotes.speaker_vocabulary(spark, folder).collect()}
    expected: dict = {}
    for obj in _parsed_quotes(folder):
        q = obj.get("quote")
        if q is None:
            continue
        who = obj.get("character")
        toks, words = expected.get(who, (0, set()))
        expected[who] = (toks + len(q.split(" ")), words | {w.lower() for w in re.findall(r"[^\W\d_]+", q)})
    assert got == {k: (t, len(w)) for k, (t, w) in expected.items()}
