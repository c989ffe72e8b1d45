"""Approximate statistics: distinct counts, quantiles and heavy-hitter keywords.

Where groups are few and large, these use Spark's mergeable sketches
(HyperLogLog++ for distinct counts, the Greenwald-Khanna summary behind
``percentile_approx``), which are partially aggregated on every partition
and merged after the shuffle, so their memory per group is fixed however
large the group grows. Where groups are many and mostly small, exact
two-level counting is cheaper than a sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.columns import keyword_list
from trendlens.operators.totals import explode_keywords

# Relative standard deviation of the distinct-count sketches (about 4k registers).
DISTINCT_RSD = 0.02
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_videos_per_keyword(videos: DataFrame) -> DataFrame:
    """Distinct videos carrying each keyword in each country.

    There is one group per (country, keyword) -- millions at scale, most of
    them small -- and a sketch accurate enough for every group costs
    kilobytes of buffer per group. Counting distinct (country, keyword,
    video) triples first and then counting per group is exact and moves
    only the distinct triples, so it is cheaper here than a sketch.
    """
    kw = explode_keywords(videos.select("country", "video_id", "tags"))
    triples = kw.select("country", "tag", "video_id").distinct()
    return triples.groupBy("country", "tag").agg(F.count("video_id").cast("double").alias("est_videos"))


# One group per country, so a finer sketch (about 64k registers) costs little.
COUNTRY_RSD = 0.005


def distinct_channels_by_country(videos: DataFrame, rsd: float = COUNTRY_RSD) -> DataFrame:
    """Estimated distinct channels trending in each country (standard error 0.5%)."""
    return videos.groupBy("country").agg(
        F.approx_count_distinct("channel_title", rsd).cast("double").alias("est_channels"))


def distinct_keywords_by_country_day(videos: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct keywords per trending day and country."""
    kw = explode_keywords(videos.select("trending_date", "country", "tags"))
    return kw.groupBy("trending_date", "country").agg(
        F.approx_count_distinct("tag", rsd).cast("double").alias("est_keywords"))


def views_quantiles_by_country(videos: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per country."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    out = videos.where(F.col("views").isNotNull()).groupBy("country").agg(q.alias("_q"))
    return out.select(
        "country",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def heavy_hitter_keywords(videos: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Keywords making up at least ``min_share`` of all keyword occurrences.

    Occurrence counts are combined per keyword on the map side, so the
    share is exact. The grand total is the number of pieces per row summed
    in one scan, without expanding the rows.
    """
    pieces = F.when(F.col("tags").isNotNull(), F.size(keyword_list("tags"))).otherwise(F.lit(0))
    total = videos.select(F.sum(pieces).alias("t")).first()["t"] or 0
    kw = explode_keywords(videos.select("tags"))
    counts = kw.groupBy("tag").agg(F.count(F.lit(1)).alias("_n"))
    if total == 0:
        return counts.select("tag", F.lit(None).cast("double").alias("est_share")).limit(0)
    share = F.col("_n") / F.lit(float(total))
    return counts.where(share >= F.lit(min_share)).select("tag", share.alias("est_share"))
