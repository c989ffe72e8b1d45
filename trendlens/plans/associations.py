"""Association rules between keywords of the same video."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.plans.dashboards import known_videos, real_keywords
from trendlens.session import materialize


def keyword_rules(videos: DataFrame, min_support: Fraction = Fraction(1, 500),
                  min_confidence: Fraction = Fraction(1, 5)) -> DataFrame:
    """Which keyword suggests which other one: (tag, suggested_tag) with n_videos, confidence and lift.

    A pair needs ``min_support`` of all videos with keywords, and
    ``min_confidence`` of those with ``tag``. Both of its keywords are then
    on that many videos, so rarer ones are left out before pairs are made:
    the number of keywords that are paired depends on ``min_support``, not
    on the size of the feed. Fractions keep the limits exact.
    """
    sets = materialize(real_keywords(known_videos(videos).select("video_id", "tags")).distinct(), "video-keywords")
    n = sets.select("video_id").distinct().count()
    enough = F.col("n_videos") * min_support.denominator >= min_support.numerator * n
    counts = materialize(sets.groupBy("tag").agg(F.count(F.lit(1)).alias("n_videos")).where(enough), "keyword-counts")
    frequent = sets.join(counts.select("tag"), "tag")
    pairs = frequent.join(frequent.withColumnRenamed("tag", "other"), "video_id").where("tag < other").groupBy(
        "tag", "other").agg(F.count(F.lit(1)).alias("n_videos")).where(enough)
    both = F.explode(F.array(F.struct("tag", F.col("other").alias("suggested_tag")),
                             F.struct(F.col("other").alias("tag"), F.col("tag").alias("suggested_tag"))))
    rules = pairs.select(both.alias("rule"), "n_videos").select("rule.*", "n_videos").join(
        counts.select("tag", F.col("n_videos").alias("with_tag")), "tag").join(
        counts.select(F.col("tag").alias("suggested_tag"), F.col("n_videos").alias("with_suggested")), "suggested_tag")
    confident = F.col("n_videos") * min_confidence.denominator >= min_confidence.numerator * F.col("with_tag")
    confidence = F.col("n_videos") / F.col("with_tag")
    return rules.where(confident).select(
        "tag", "suggested_tag", "n_videos", confidence.alias("confidence"),
        (confidence / (F.col("with_suggested") / F.lit(n))).alias("lift"))
