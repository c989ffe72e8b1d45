import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.golden import EXPECTED, GOLDEN_ROWS, GOLDEN_SCHEMA, GOLDEN_SCORES
from trendlens.operators.leaderboard import leaderboard
from trendlens.operators.totals import explode_keywords, measure_expr, with_score
from trendlens.plans.reports import FAMILIES, REPORTS, REPORTS_BY_NAME, SharedTotals, build, finish


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN_ROWS, GOLDEN_SCHEMA)


def test_scores(golden):
    rows = with_score(golden).select("score").collect()
    assert [r["score"] for r in rows] == GOLDEN_SCORES


def test_keywords_expand_to_thirteen_rows(golden):
    tags = [r["tag"] for r in explode_keywords(golden.select("tags")).collect()]
    assert len(tags) == 13
    assert all('"' not in t and "|" not in t for t in tags)
    assert sorted(tags).count("") == 1


@pytest.mark.parametrize("name", [r.name for r in REPORTS])
def test_each_report_alone(golden, name):
    assert normalise(build(golden, name).collect()) == normalise(EXPECTED[name])


def test_reports_from_shared_aggregates(golden):
    shared = SharedTotals(golden)
    try:
        for r in REPORTS:
            got = finish(r, shared.totals(r)).collect()
            assert normalise(got) == normalise(EXPECTED[r.name]), r.name
    finally:
        shared.release()


@pytest.mark.parametrize("family", FAMILIES)
def test_totals_of_a_family_hold_only_what_its_reports_rank_by(golden, family):
    reports = [REPORTS_BY_NAME[name] for name in FAMILIES[family]]
    shared = SharedTotals(golden, reports)
    try:
        for (fine, entity), base in shared.bases.items():
            assert set(base.columns) == {*fine, entity, *(r.measure for r in reports if r.entity == entity)}
        for r in reports:
            assert normalise(finish(r, shared.totals(r)).collect()) == normalise(EXPECTED[r.name]), r.name
    finally:
        shared.release()


def test_reports_share_passes_and_worldwide_totals(golden):
    shared = SharedTotals(golden)
    try:
        for entity in ("channel_title", "video_id", "category_id"):
            # Totalled together: each row is expanded to one for each of the three.
            assert "Expand" in shared.bases[("country",), entity]._jdf.queryExecution().executedPlan().toString()
        for r in REPORTS:
            if not r.per:
                above_cache = shared.totals(r)._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
                assert "Aggregate" not in above_cache, r.name
    finally:
        shared.release()


def test_missing_entities_keep_totals_of_their_own(spark):
    # Made-up rows: each entity is NULL in some rows, also in rows of a country that is NULL.
    rows = [(c, v, ch, cat, likes) for i, c in enumerate(["US", None]) for v, ch, cat, likes in
            [("v1", None, 1, 5 + i), (None, "A", None, 7), (None, None, None, None), ("v1", "A", 1, 2), ("v2", "B", None, None)]]
    videos = spark.createDataFrame(rows, "country string, video_id string, channel_title string, category_id long, likes long").selectExpr(
        "*", "'26.01.05' as trending_date", "'a|b' as tags", "1L as views", "0L as dislikes", "1L as comment_count", "false as comments_disabled")
    reports = [r for r in REPORTS if r.entity != "tag"]
    shared = SharedTotals(videos, reports)
    try:
        for r in reports:
            alone = videos.selectExpr("*", "likes + 23 as score").groupBy(*r.per, r.entity).agg(measure_expr(r.measure).alias(r.total))
            assert normalise(shared.totals(r).collect()) == normalise(alone.collect()), r.name
    finally:
        shared.release()


def test_daily_reports_are_listed_by_day(golden):
    rows = build(golden, "daily_top_keyword_by_country").collect()
    assert [r["trending_date"] for r in rows] == sorted(r["trending_date"] for r in rows)


def test_null_channel_never_wins_a_tie(golden):
    # With k = 2, GB must give Gamma and Alpha, not the NULL channel.
    top2 = leaderboard(golden, "channel_title", "rows", "country", k=2).where(F.col("country") == "GB")
    assert [r["entity"] for r in top2.orderBy("position").collect()] == ["Gamma", "Alpha"]


def test_global_report_relations(golden):
    r13 = build(golden, "keyword_score_ranking_global").orderBy("row_num").collect()
    r15 = build(golden, "top5_keywords_score_global").collect()
    assert [(r["tag"], r["total_score"]) for r in r13[:5]] == [(r["tag"], r["total_score"]) for r in r15]
    assert build(golden, "top_tag_by_views").collect() == build(golden, "top_keyword_views_global").collect()
