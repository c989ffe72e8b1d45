"""The distributed ordering gives exactly what a plain window gives."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trendlens.operators.leaderboard import leaderboard
from trendlens.operators.ranking import positions, top_k


def _rows(seed, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = rnd.choice(["A", "B", "C", None])
        # Many ties and NULL totals, plus one hot value holding a third of the rows.
        value = 7 if rnd.random() < 0.33 else rnd.choice([None, 0, 1, 2, 3, rnd.randint(-50, 50)])
        rows.append((group, f"e{i:05d}", value))
    rows.append(("A", None, 7))
    return rows


@pytest.mark.parametrize("method", ["number", "rank"])
@pytest.mark.parametrize("per", [[], ["g"]])
@pytest.mark.parametrize("parts", [1, 3, 16])
def test_range_matches_window(spark, method, per, parts):
    df = spark.createDataFrame(_rows(parts), "g string, e string, v long")
    a = positions(df, "v", ["e"], per, method, "p", "range", parts).collect()
    b = positions(df, "v", ["e"], per, method, "p", "window").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(-3, 3))),
                min_size=1, max_size=40))
def test_range_rank_on_small_inputs(spark, values):
    rows = [(g, f"e{i}", v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, e string, v long")
    for per in ([], ["g"]):
        a = positions(df, "v", ["e"], per, "rank", "p", "range", 4).collect()
        b = positions(df, "v", ["e"], per, "rank", "p", "window").collect()
        assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def _brute_order(rows):
    # total descending with NULL last, then entity ascending with NULL last
    return sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[1] is None, r[1] or ""))


def test_top_k_global_and_grouped(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g string, e string, v long")
    got = [tuple(r) for r in top_k(df, "v", 3, tie=["e"], number="n").orderBy("n").collect()]
    assert got == [(*r, i + 1) for i, r in enumerate(_brute_order(rows)[:3])]
    grouped = sorted(map(tuple, top_k(df, "v", 2, tie=["e"], per=["g"]).collect()), key=repr)
    expected = []
    for g in {r[0] for r in rows}:
        expected += _brute_order([r for r in rows if r[0] == g])[:2]
    assert grouped == sorted(expected, key=repr)


def test_leaderboard_rank_with_k_keeps_ties(spark):
    rows = [("a", 5), ("b", 5), ("c", 4), ("d", None)]
    df = spark.createDataFrame([("US", "x", e, 1, v) for e, v in rows],
                               "country string, trending_date string, channel_title string, n long, views long")
    out = leaderboard(df, "channel_title", "views", "none", k=1, method="rank").collect()
    assert sorted((r["entity"], r["position"]) for r in out) == [("a", 1), ("b", 1)]


def test_window_count_equals_grouped_count(spark):
    from pyspark.sql import functions as F

    from trendlens.operators.totals import with_group_count

    df = spark.createDataFrame(_rows(3), "g string, e string, v long")
    windowed = with_group_count(df, ["g"], "n").groupBy("g").agg(F.max("n").alias("n"))
    grouped = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, windowed.collect()), key=repr) == sorted(map(tuple, grouped.collect()), key=repr)


@pytest.mark.parametrize("kwargs", [
    {"entity": "title", "measure": "rows"},
    {"entity": "tag", "measure": "shares"},
    {"entity": "tag", "measure": "rows", "scope": "week"},
    {"entity": "tag", "measure": "rows", "k": 0},
])
def test_leaderboard_rejects_unknown_parameters(spark, kwargs):
    df = spark.createDataFrame([("US", "d", "t", "c", 1, 2, 3, 4, 5, False)],
                               "country string, trending_date string, tags string, channel_title string, "
                               "category_id long, views long, likes long, dislikes long, comment_count long, "
                               "comments_disabled boolean")
    with pytest.raises(ValueError):
        leaderboard(df, **kwargs)
