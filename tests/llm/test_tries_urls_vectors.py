"""Conversation tries, URL rules and whitening against plain Python.

Turns, URLs, rules and vectors are made up for these tests.
"""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from aerolith.llm import conversation_trie, url_filters, whitening

TURNS = "conv_id long, turn int, role string, text string, depth string"


def expected_trie(conversations):
    members = defaultdict(list)
    for conv in sorted(conversations):
        for d in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:d])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(n[:-1] == node for n in members if n),
                     sum(n not in inner for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_of_odd_conversations(spark):
    start = [("system", "Be brief. é"), ("user", "Hi")]
    conversations = {
        3: [*start, ("assistant", "Hello")], 10: [*start, ("assistant", "Hello")], 11: start, 12: [("", ""), ("user", "x" * 100_000)],
        13: [("", "")], 14: [], 15: [start[0]] * 150, 16: [*[start[0]] * 150, ("user", "end")], -2: [("user", "Hi")], 1000: [start[0]] * 64,
    }
    rows = [(c, i if i else None, r or None, t or None, "other") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "")], TURNS).repartition(5)
    trie = conversation_trie.describe_trie(turns, spark.createDataFrame([(14,), (3,), (None,)], "conv_id long"))
    got = [tuple(r)[2:] for r in trie.select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                             "saved_bytes", "ends_sha256").collect()]
    assert sorted(got, key=str) == expected_trie(conversations)


def test_trie_of_many_shards(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_SHARD_CONVERSATIONS", 50)
    monkeypatch.setattr(conversation_trie, "_SEGMENT_TURNS", 3)
    monkeypatch.setattr(conversation_trie, "_IDS_IN_CHUNK", 7)
    rng = np.random.default_rng(3)
    conversations = {c: [("user", "ab"[rng.integers(2)]) for _ in range(rng.integers(0, 9))] for c in range(300)}
    turns = spark.createDataFrame([(c, i, r, t, "") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)], TURNS)
    trie = conversation_trie.describe_trie(turns, spark.range(300).toDF("conv_id"))
    assert sorted([tuple(r)[2:] for r in trie.select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                     "saved_bytes", "ends_sha256").collect()], key=str) == expected_trie(conversations)


def test_empty_trie(spark):
    assert conversation_trie.describe_trie(spark.createDataFrame([], TURNS)).collect() == []


def verdict(url, rules, default="allow"):
    rest = (url or "").partition("://")[2]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match("[^/?#]*", rest)[0])
    path = re.match("[^?#]*", rest[len(host):])[0]
    fitting = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    found = max(fitting, default=(0, None, default))
    return host, path, found[1], found[2]


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("a.example.net", "/en/", "allow"),
         ("a.example.net", "/en/x/y", "allow"), ("example.com", "", "block"), ("org", "/fr/", "allow"), ("b-c.org", "/", "block"),
         ("example.com", "/de/", "allow"), ("co.example.com", "/d", "block")]
PAGES = ["http://a.example.net/en/x/y?q", "http://a.example.net/en/x/z", "http://a.example.net/en/", "http://A.EXAMPLE.NET/", "https://net", "https://net/",
         "x.example.net/en/", "http://x.example.net?/en/", "http://xexample.com/de/", "ftp://u.co.example.com/de/#a", "http://example.com", None, "",
         "://", "http://b-c.org/fr/", "http://b.org/fr/é", "http://example.net.:80/en/", "http://a..net/x://y", "http://x.net/" + "long/" * 20_000]


def test_url_rules(spark):
    pages = spark.createDataFrame([(i % 17, u, "h") for i, u in enumerate([*PAGES, *PAGES[:3], *PAGES[:1] * 500])], "page_id long, url string, host string")
    rules = spark.createDataFrame([(*r, 1) for r in RULES], "host string, path string, verdict string, page_id int")
    got = url_filters.judge_urls(pages.repartition(4), rules)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((r.page_id, *verdict(r.url, RULES)) for r in pages.collect()), key=str)
    assert {r.verdict for r in url_filters.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
    assert url_filters.judge_urls(pages.limit(0), rules).collect() == []


def test_random_nested_url_rules(spark):
    rng = np.random.default_rng(8)

    def name(separator, most):
        return separator.join("ab"[i] for i in rng.integers(0, 2, rng.integers(1, most)))
    rules = list({(name(".", 4), "/" + name("/", 5)): str(rng.choice(["allow", "block"])) for _ in range(60)}.items())
    rules = [(h, p, v) for (h, p), v in rules]
    pages = spark.createDataFrame([(i, f"http://{name('.', 6)}/{name('/', 7)}") for i in range(1500)], "page_id long, url string")
    got = url_filters.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(map(tuple, got.collect())) == sorted((r.page_id, *verdict(r.url, rules)) for r in pages.collect())


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    made = rng.normal(0, [3, 1, 0.5, 2, 0], (400, 5)) @ np.linalg.qr(rng.normal(size=(5, 5)))[0] + 7
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(1, made[1].tolist())] * 50
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [1.0, float("nan"), 1.0, 1.0, 1.0]),
           (904, [float("inf")] * 5), (905, [1.0, 2.0]), (906, [1e30] * 5)]
    return spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, x int").repartition(3), rows


def test_whitening_equals_numpy(vectors):
    steps = whitening.in_steps(vectors[0])
    fit = whitening.distinct_vectors(steps)
    model = whitening.fit_whitening(fit)
    x = {i: np.floor(np.array(v) * 64).astype(int) for i, v in vectors[1]}
    distinct = np.unique(list(x.values()), axis=0)
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.n == len(distinct) and np.allclose(model.eigenvalues, values[::-1])
    assert np.allclose(np.abs((model.components * components[:, ::-1]).sum(0)), 1)
    assert whitening.identity_error(fit, model) < 1e-9
    got = whitening.whiten(steps, model).collect()
    assert sorted(r.vec_id for r in got) == sorted(i for i, _ in vectors[1])
    for r in got:
        centred = model.n * x[r.vec_id] - distinct.sum(0)
        assert int(r.deviation) == int((centred ** 2).sum())
        assert np.allclose(r.whitened, centred / model.n @ model.components / np.sqrt(model.eigenvalues))


def test_large_deviations_stay_exact():
    model = whitening.Whitening(10**9, [5 * 10**9 + 1, 0], np.eye(2), np.ones(2), np.ones(2))
    centred = whitening._centred(np.array([[2_000_000, -3]]), model)
    assert (centred ** 2).sum() == (2_000_000 * 10**9 - 5 * 10**9 - 1) ** 2 + 9 * 10**18


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.25])], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]])
def test_too_few_vectors_have_no_components(spark, rows):
    steps = whitening.in_steps(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    fit = whitening.distinct_vectors(steps)
    model = whitening.fit_whitening(fit)
    assert whitening.identity_error(fit, model) == 0
    assert [(r.vec_id, r.whitened, int(r.deviation)) for r in whitening.whiten(steps, model).orderBy("vec_id").collect()] == [(i, [], 0) for i, _ in rows]
