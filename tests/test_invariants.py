"""Relations that must hold between reports on real-sized input."""

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir, normalise
from trendlens.plans.reports import build
from trendlens.sources.trending import read_trending_rows


@pytest.fixture(scope="module")
def feed(spark):
    return read_trending_rows(spark, data_dir("sf0.01"))


def rows(df):
    return normalise(df.collect())


def test_top_category_is_rank_one(feed):
    top = build(feed, "top_category_likes_global").first()
    ranked = build(feed, "category_likes_rank_global").where(F.col("rnk") == 1).collect()
    assert (top["category_id"], top["total_likes"]) in {(r["category_id"], r["total_likes"]) for r in ranked}


def test_top_keyword_per_country_is_in_the_top_five(feed):
    top1 = {(r["country"], r["tag"], r["total_score"]) for r in build(feed, "top_keyword_score_by_country").collect()}
    top5 = {tuple(r) for r in build(feed, "top5_keywords_score_by_country").collect()}
    assert top1 <= top5


def test_global_leaders_agree(feed):
    assert rows(build(feed, "top_tag_by_views")) == rows(build(feed, "top_keyword_views_global"))
    ranking = build(feed, "keyword_score_ranking_global").where(F.col("row_num") <= 5).drop("row_num")
    assert rows(ranking) == rows(build(feed, "top5_keywords_score_global"))


@pytest.mark.parametrize("name", ["video_likes_rank_by_country", "daily_top_keyword_global",
                                  "top5_keywords_dislikes_by_country", "keyword_score_ranking_global"])
def test_repartitioning_changes_nothing(feed, name):
    shuffled = feed.repartition(13, "video_id")
    assert rows(build(shuffled, name)) == rows(build(feed, name))
