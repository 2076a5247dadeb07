"""Archives, URL rules, vector search and components against plain restatements."""

import base64
import hashlib
import math
import re

import numpy as np
import pytest

from keytrail.llm import nearest, url_filter, warc
from keytrail.llm.components import connected_components


def test_archives_give_back_what_was_written(spark, tmp_path):
    html = {1: "<p>a</p>", 2: "<p>a</p>", 3: None, 4: "", 5: "é" * 5000, 6: "x\r\n\r\ny\0", 7: "<p>a</p>"}
    rows = [(k, None if k == 4 else f"http://a.org/{k}", t, "other") for k, t in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string")
    folder = f"file://{tmp_path}/archives"
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert set(found) == set(html)
    for k, text in html.items():
        payload = (text or "").encode()
        row, last = found[k], {1: 7, 2: 7, 3: 4}.get(k)
        assert (row.record_type, row.refers_to) == (("revisit", last) if last else ("response", None))
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == (None if last else payload)
    none = warc.write_archives(pages.where("false"), folder)
    assert warc.read_archives(none, folder).isEmpty()


def test_urls_follow_rules_and_aliases(spark):
    html = '<link rel="canonical" href="/bad">'
    pages = spark.createDataFrame(
        [
            (1, "http://Sub.A.org/ok?x", None), (2, "http://b.com/bad/1", ""), (3, "http://c.net/1", None), (4, "http://c.net/2", None),
            (5, "no address", None), (6, None, None), (7, "http://b.com/free", html), (8, "http://xa.org/ok", None), (9, "http://a.org", None),
        ],
        "page_id long, url string, html string",
    )
    rules = spark.createDataFrame(
        [("a.org", "/", "allow"), ("b.com", "/bad", "block"), ("org", "/o", "block")], "host string, path string, verdict string"
    )
    redirects = spark.createDataFrame(
        [("http://c.net/1", "http://short/1"), ("http://short/1", "http://b.com/bad/1"), ("http://Sub.A.org/ok?x", "http://short/1")],
        "url string, target string",
    )
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules, redirects).collect()}
    assert found == {
        1: ("sub.a.org", "/ok", "a.org/", "allow"), 2: ("b.com", "/bad/1", "b.com/bad", "block"),
        3: ("c.net", "/1", None, "block"), 4: ("c.net", "/2", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("b.com", "/free", None, "block"), 8: ("xa.org", "/ok", "org/o", "block"), 9: ("a.org", "", None, "allow"),
    }
    assert url_filter.judge(pages.where("false"), rules, redirects.where("false")).isEmpty()


@pytest.mark.parametrize("n", [0, 3, 300])
def test_nearest_vectors(spark, n):
    values = np.random.default_rng(1).normal(size=(n, 5)).round(1)  # rounding makes ties
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(values)]
    bad = [(1001, None), (1002, [1.0, None, 1.0, 1.0, 1.0]), (1003, [float("nan")] * 5), (1004, [float("inf")] * 5), (1005, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table["vec_id"] % 7 == 0, k=6).collect()
    whole = {k: [math.floor(64 * x) for x in v] for k, v in rows}
    expected = set()
    for q in (k for k in whole if k % 7 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
        expected |= {(q, rank + 1, k, -s) for rank, (s, k) in enumerate(scores[:6])}
    assert {tuple(r) for r in found} == expected


def test_vector_search_is_spread_over_tasks(spark, monkeypatch):
    for name, most in {"GROUP_VECTORS": 64, "GROUP_QUERIES": 32, "BLOCK_VECTORS": 16, "BLOCK_QUERIES": 8, "STEP": 50}.items():
        monkeypatch.setattr(nearest, name, most)
    values = np.random.default_rng(2).integers(-3, 4, size=(500, 6))  # few values make ties
    table = spark.createDataFrame([(k, [x / 64 for x in v]) for k, v in enumerate(values.tolist())], "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table["vec_id"] % 5 == 0, k=7)
    scores = values @ values.T
    expected = {}
    for q in range(0, 500, 5):
        order = [k for k in np.lexsort((np.arange(500), -scores[q])) if k != q][:7]
        expected |= {(q, rank + 1): (k, scores[q, k]) for rank, k in enumerate(order)}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()} == expected
    # Vectors of one length don't all meet in one task.
    assert re.search(r"hashpartitioning\(size#\d+, row#\d+L?, column#\d+L?", found._jdf.queryExecution().toString())


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(1000, k) for k in range(500, 700)]
    edges = spark.createDataFrame([*chain, *star, (3, 3), (None, 3), (9, 8), (8, 9)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 500 for k in (*range(500, 700), 1000)} | {8: 8, 9: 8}
