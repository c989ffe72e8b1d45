"""Keyword tables: expansion, scoring, totals, positions and daily ranks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.leaderboard import select_positions
from trendlens.operators.ranking import positions
from trendlens.operators.totals import KEYWORD_MEASURES, explode_keywords, keyword_totals, with_score
from trendlens.session import materialize

TOTAL_COLUMNS = list(KEYWORD_MEASURES)


def engagement_scores(videos: DataFrame) -> DataFrame:
    """Every row with its four score components and total score."""
    scored = with_score(
        videos.select("video_id", "country", "trending_date", "likes", "dislikes", "comment_count",
                      "comments_disabled"),
        components=True,
    )
    return scored.select("video_id", "country", "trending_date", "likes_score", "dislikes_score",
                         "comments_score", "comments_disabled_score", "score")


def keyword_rows(videos: DataFrame) -> DataFrame:
    """One row per keyword occurrence: video, country, trending date and keyword."""
    return explode_keywords(videos.select("video_id", "country", "trending_date", "tags"))


def totals_by_country(videos: DataFrame) -> DataFrame:
    """The five keyword measures per (country, keyword)."""
    rows = with_score(videos.select("country", "tags", "views", "likes", "dislikes", "comment_count",
                                    "comments_disabled"))
    return keyword_totals(rows, ("country", "tag")).select("country", "tag", *TOTAL_COLUMNS)


def totals_global(videos: DataFrame) -> DataFrame:
    """The five keyword measures per keyword over all countries."""
    rows = with_score(videos.select("tags", "views", "likes", "dislikes", "comment_count", "comments_disabled"))
    return keyword_totals(rows, ("tag",)).select("tag", *TOTAL_COLUMNS)


POSITION_OF = {
    "pos_views": "total_views",
    "pos_trending": "total_trending",
    "pos_score": "total_score",
    "pos_likes": "total_likes",
    "pos_dislikes": "total_dislikes",
}


def positions_by_country(videos: DataFrame) -> DataFrame:
    """Every keyword's five totals and its position by each within its country.

    The totals are computed once and written out. Each measure is numbered on
    its own narrow table (ties by keyword), and one grouping by country and
    keyword puts the five tables together.
    """
    totals = materialize(totals_by_country(videos), "keyword-totals")
    numbered = [positions(totals.select("country", "tag", total), total, ["tag"], ["country"], name=pos)
                for pos, total in POSITION_OF.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), numbered)
    values = [*TOTAL_COLUMNS, *POSITION_OF]
    return together.groupBy("country", "tag").agg(*[F.max(c).alias(c) for c in values])


def score_ranking_by_country(videos: DataFrame) -> DataFrame:
    """Every keyword numbered by total score within its country."""
    rows = explode_keywords(with_score(videos.select("country", "tags", "likes", "dislikes", "comment_count",
                                                     "comments_disabled")))
    totals = rows.groupBy("country", "tag").agg(F.sum("score").cast("long").alias("total_score"))
    ranked = select_positions(totals, "total_score", "tag", ["country"], None, "number", "row_num")
    return ranked.select("country", "tag", "total_score", "row_num")


def daily_likes_ranking_by_country(videos: DataFrame) -> DataFrame:
    """Every keyword ranked by likes for each trending day and country (ties share)."""
    rows = explode_keywords(videos.select("trending_date", "country", "tags", "likes"))
    totals = rows.groupBy("trending_date", "country", "tag").agg(F.sum("likes").cast("long").alias("total_likes"))
    ranked = select_positions(totals, "total_likes", "tag", ["trending_date", "country"], None, "rank", "rnk")
    return ranked.select("trending_date", "country", "tag", "total_likes", "rnk")
