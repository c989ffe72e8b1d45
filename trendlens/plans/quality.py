"""Data quality: repeated deliveries, latest crawls and per-country profiles.

Rows compare over all 16 feed columns with NULLs equal. Grouping first collapses exact
repeats on the map side, so a row delivered many times is combined before
it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.schema import FEED_COLUMNS

APPEARANCE = ["country", "video_id", "trending_date"]


def distinct_rows(feed: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns of each distinct feed row with its multiplicity ``_copies``.

    Rows are told apart by two 64-bit hashes of all feed columns, so that long
    texts aren't shuffled. The hashes skip NULLs, hence the flags.
    """
    columns = [F.col(c) for c in FEED_COLUMNS]
    nulls = [c.isNull() for c in columns]
    hashes = [F.xxhash64(F.lit(seed), *columns, *nulls).alias(f"_hash{seed}") for seed in (1, 2)]
    return feed.select(*keep, *hashes).groupBy(*keep, "_hash1", "_hash2").agg(F.count(F.lit(1)).alias("_copies"))


def appearance_duplicates(feed: DataFrame) -> DataFrame:
    """Appearances delivered more than once, with row and distinct-version counts."""
    versions = distinct_rows(feed, *APPEARANCE, "ingested_at")
    out = versions.groupBy(*APPEARANCE).agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return out.where(F.col("n_rows") >= 2)


def appearance_latest_crawl(feed: DataFrame) -> DataFrame:
    """One row per appearance: the latest delivery (then most views, then most likes).

    ``max`` over a struct compares field by field with NULL lowest, which is
    exactly the preference order; it is an ordinary aggregate, so a video
    with many deliveries is reduced on every partition before the shuffle.
    """
    others = [c for c in FEED_COLUMNS if c not in ("ingested_at", "views", "likes")]
    best = F.max(F.struct(F.col("ingested_at"), F.col("views"), F.col("likes"), *[F.col(c) for c in others]))
    out = feed.groupBy(*APPEARANCE).agg(best.alias("_best"))
    return out.select(*[F.col(f"_best.{c}").alias(c) for c in FEED_COLUMNS], "country")


def quality_profile(feed: DataFrame) -> DataFrame:
    """Per-country counts of rows, repeats, junk ids, NULLs and removed videos."""
    flags = {"n_junk_video_id": F.col("video_id").isNull() | (F.col("video_id") == "#NAME?")}
    for c in ("tags", "trending_date", "views", "likes", "dislikes", "comment_count"):
        flags[f"n_null_{c}"] = F.col(c).isNull()
    flags["n_removed"] = F.coalesce("video_error_or_removed", F.lit(False))
    versions = distinct_rows(feed.withColumns(flags), "country", *flags)
    return versions.groupBy("country").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_repeat_rows"),
        *[F.sum(F.when(F.col(flag), F.col("_copies")).otherwise(0)).cast("long").alias(flag) for flag in flags],
    )
