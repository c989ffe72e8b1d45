"""Channel, video and category tables beyond the fixed leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.leaderboard import select_positions
from trendlens.operators.ranking import top_k
from trendlens.operators.totals import with_score
from trendlens.plans import reports


def _score_totals(videos: DataFrame, keys: list[str]) -> DataFrame:
    rows = with_score(videos.select(*keys, "likes", "dislikes", "comment_count", "comments_disabled"))
    return rows.groupBy(*keys).agg(F.sum("score").cast("long").alias("total_score"))


def channel_score_ranking(videos: DataFrame) -> DataFrame:
    """Every channel ranked by total engagement score (ties share a rank)."""
    ranked = select_positions(_score_totals(videos, ["channel_title"]), "total_score", "channel_title", [], None,
                              "rank", "rnk")
    return ranked.select("channel_title", "total_score", "rnk")


def video_score_ranking(videos: DataFrame) -> DataFrame:
    """Every video ranked by total engagement score over all countries and days."""
    ranked = select_positions(_score_totals(videos, ["video_id"]), "total_score", "video_id", [], None, "rank", "rnk")
    return ranked.select("video_id", "total_score", "rnk")


def category_score_ranking_by_country(videos: DataFrame) -> DataFrame:
    """Every category ranked by total engagement score within each country."""
    ranked = select_positions(_score_totals(videos, ["country", "category_id"]), "total_score", "category_id",
                              ["country"], None, "rank", "rnk")
    return ranked.select("country", "category_id", "total_score", "rnk")


def channel_counts(videos: DataFrame) -> DataFrame:
    """Appearances (rows) of every channel in every country.

    Attaching a window count to every row and then keeping each group's
    maximum (``with_group_count``) gives the same rows, but shuffles every
    input row; the grouped count shuffles only partial counts.
    """
    return videos.groupBy("country", "channel_title").agg(F.count(F.lit(1)).alias("country_wise_count"))


def top_k_channels_by_country(videos: DataFrame, k: int = 1) -> DataFrame:
    """The k busiest channels of each country, numbered 1..k."""
    out = top_k(channel_counts(videos), "country_wise_count", k, tie=["channel_title"], per=["country"],
                number="row_num")
    return out.select("country", "channel_title", "country_wise_count", "row_num")


def channel_distinct_videos_by_country(videos: DataFrame) -> DataFrame:
    """In each country, the channel with the most distinct trending videos."""
    counts = videos.groupBy("country", "channel_title").agg(F.countDistinct("video_id").alias("n_videos"))
    return top_k(counts, "n_videos", 1, tie=["channel_title"], per=["country"]).select(
        "country", "channel_title", "n_videos")


def channel_distinct_videos_global(videos: DataFrame) -> DataFrame:
    """The channel with the most distinct trending videos over all countries."""
    counts = videos.groupBy("channel_title").agg(F.countDistinct("video_id").alias("n_videos"))
    return top_k(counts, "n_videos", 1, tie=["channel_title"]).select("channel_title", "n_videos")


def daily_top_video_views_by_country(videos: DataFrame) -> DataFrame:
    """The most viewed video on each trending day in each country."""
    totals = videos.groupBy("trending_date", "country", "video_id").agg(F.sum("views").cast("long").alias("total_views"))
    return top_k(totals, "total_views", 1, tie=["video_id"], per=["trending_date", "country"]).select(
        "trending_date", "country", "video_id", "total_views")


def category_likes_rank_named(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Category likes ranks per country with each category's published name.

    The lookup has one row per (country, category). No broadcast is forced:
    adaptive execution broadcasts it when its measured size is under the
    session's threshold and falls back to a shuffle join otherwise.
    """
    ranked = reports.build(videos, "category_likes_rank_by_country")
    lookup = categories.select("country", "category_id", F.col("title").alias("category_title")).dropDuplicates(
        ["country", "category_id"])
    out = ranked.join(lookup, on=["country", "category_id"], how="left")
    return out.select("country", "category_id", "category_title", "total_likes", "rnk")
