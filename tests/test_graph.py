"""Keyword graph jobs against plain-Python versions on small made-up rows."""

import pytest

from tests import brute
from trendlens.plans import graph
from trendlens.session import materialize

TAGS = [
    "a|b|c", "c|d", '"e"|f', "f|e", "g", "g", "", "h||h", None, "x|y|z|x", "z|w", "B|a", "solo",
    "p|q", "q|r", "r|s", "s|t", "t|u", "u|v", "v|p",
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(t,) for t in TAGS], "tags string")


def test_components(rows):
    got = {r["tag"]: r["component"] for r in graph.keyword_components(rows).collect()}
    assert got == brute.components(TAGS)


def test_components_of_a_long_chain(spark):
    tags = [f"k{i:03}|k{i + 1:03}" for i in range(150)]
    chain = spark.createDataFrame([(t,) for t in tags], "tags string")
    assert {r["component"] for r in graph.keyword_components(chain).collect()} == {"k000"}


def test_pagerank(rows):
    got = {r["tag"]: r["rank_score"] for r in graph.keyword_pagerank(rows, steps_per_round=5).collect()}
    want = brute.pagerank(TAGS, iterations=400)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(want[k], 1e-12) + 1e-12 for k in want)


def test_pagerank_needs_few_steps(rows, monkeypatch):
    """Each step shuffles all occurrences; plain power steps would take about 170."""
    written = []
    monkeypatch.setattr(graph, "materialize", lambda df, label="table": written.append(label) or materialize(df, label))
    graph.keyword_pagerank(rows, steps_per_round=5)
    assert 0 < written.count("pagerank") <= 14
