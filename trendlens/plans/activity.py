"""Calendar views of the feed: runs, streaks, time to trend and daily activity.

Trending dates are ``yy.dd.mm`` text; these jobs read them as calendar days
(year 20yy) and ignore rows whose date is missing or unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.columns import trending_day
from trendlens.operators.totals import explode_keywords

JUNK_ID = "#NAME?"
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def video_trending_runs(videos: DataFrame) -> DataFrame:
    """Per (country, video): rows, distinct days, first and last day, peak views."""
    rows = videos.select("country", "video_id", trending_day().alias("day"), "views")
    return rows.groupBy("country", "video_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("day").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("views").alias("max_views"),
    )


def trending_streaks(videos: DataFrame) -> DataFrame:
    """Every maximal run of consecutive trending days of a video in a country.

    Days are deduplicated first; within a (country, video) the difference
    between a day and its position is constant along a run, which labels
    the run. The window is per video, so no group is large.
    """
    days = (
        videos.where(F.col("video_id").isNotNull())
        .select("country", "video_id", trending_day().alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("country", "video_id").orderBy("day")
    labelled = days.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w)))
    return labelled.groupBy("country", "video_id", "_run").agg(
        F.min("day").alias("streak_start"),
        F.max("day").alias("streak_end"),
        F.count(F.lit(1)).cast("long").alias("n_days"),
    ).drop("_run")


def chart_survival(videos: DataFrame) -> DataFrame:
    """The chance that a video stays on its country's chart for more than n days (Kaplan-Meier estimate).

    A stay that includes the country's last day is still open: it counts among
    those at risk up to its length so far, but not as ended. The running totals
    have one row per country and length of stay.
    """
    stays = trending_streaks(videos.where(F.col("video_id") != JUNK_ID))
    last = stays.groupBy("country").agg(F.max("streak_end").alias("last_day"), F.max("n_days").alias("longest"))
    open_stay = F.col("streak_end") == F.col("last_day")
    lengths = stays.join(last, "country").groupBy("country", "n_days").agg(
        F.count(F.lit(1)).alias("stays"), F.count(F.when(~open_stay, 1)).alias("ended"))
    days = last.select("country", F.explode(F.sequence(F.lit(1).cast("long"), "longest")).alias("n_days"))
    country = Window.partitionBy("country")
    at_least = country.orderBy(F.desc("n_days"))
    rows = days.join(lengths, ["country", "n_days"], "left").select(
        "country", "n_days", F.sum(F.coalesce("stays", F.lit(0))).over(at_least).alias("at_risk"),
        F.coalesce("ended", F.lit(0)).alias("ended"))
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(country.orderBy("n_days"))
    return rows.withColumn("survival", staying)


def days_to_first_trend(videos: DataFrame) -> DataFrame:
    """Days from publishing to the first trending day, per (country, video)."""
    rows = videos.where(F.col("video_id").isNotNull()).select(
        "country", "video_id", trending_day().alias("day"), "publish_time")
    agg = rows.groupBy("country", "video_id").agg(
        F.min("day").alias("first_day"), F.min("publish_time").alias("_first_publish"))
    agg = agg.where(F.col("first_day").isNotNull() & F.col("_first_publish").isNotNull())
    return agg.select(
        "country",
        "video_id",
        "first_day",
        utc_date("_first_publish").alias("publish_day"),
        F.datediff("first_day", utc_date("_first_publish")).cast("long").alias("days_to_trend"),
    )


def late_flag(day: Column, ingested_at: Column, grace_hours: int) -> Column:
    """True when a row arrived more than ``grace_hours`` after the end of its day (UTC)."""
    end_of_day = (F.unix_date(day).cast("long") + 1) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(ingested_at) > end_of_day + F.lit(grace_hours * 3_600_000_000)


def daily_country_activity(videos: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Per (day, country): rows, distinct videos, views, and rows delivered late."""
    rows = videos.select("country", "video_id", "views", "ingested_at", trending_day().alias("day")).where(
        F.col("day").isNotNull())
    return rows.groupBy("day", "country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("video_id").alias("n_videos"),
        F.sum("views").cast("long").alias("total_views"),
        F.count(F.when(late_flag(F.col("day"), F.col("ingested_at"), grace_hours), 1)).alias("n_late"),
    )


def keyword_spread(videos: DataFrame, window_days: int = 7) -> DataFrame:
    """How far each keyword travelled: first trending day, countries reached, countries within a week.

    Per (keyword, country) the first day is an ordinary aggregate; the
    per-keyword window then spans at most one row per country.
    """
    rows = explode_keywords(videos.select("country", "tags", trending_day().alias("day"))).where(
        F.col("day").isNotNull())
    firsts = rows.groupBy("tag", "country").agg(F.min("day").alias("country_first"))
    w = Window.partitionBy("tag")
    firsts = firsts.withColumn("first_day", F.min("country_first").over(w))
    soon = F.datediff("country_first", "first_day") < F.lit(window_days)
    return firsts.groupBy("tag").agg(
        F.min("first_day").alias("first_day"),
        F.count(F.lit(1)).alias("n_countries"),
        F.count(F.when(soon, 1)).alias("n_countries_first_week"),
    )


def channel_momentum_by_country(videos: DataFrame, days: int = 7) -> DataFrame:
    """Appearances of each channel in a country's last ``days`` trending days against the ``days`` before.

    A country's last day is the latest day in its rows (a per-country
    aggregate, one row per country); only rows of the last 2 x ``days``
    days are kept before the grouped counts.
    """
    rows = videos.select("country", "channel_title", trending_day().alias("day")).where(F.col("day").isNotNull())
    last = rows.groupBy("country").agg(F.max("day").alias("last_day"))
    recent = rows.join(last, "country").withColumn("age", F.datediff("last_day", "day")).where(
        F.col("age") < F.lit(2 * days))
    out = recent.groupBy("country", "channel_title").agg(
        F.count(F.when(F.col("age") < F.lit(days), 1)).alias("recent_rows"),
        F.count(F.when(F.col("age") >= F.lit(days), 1)).alias("previous_rows"),
    )
    return out.withColumn("change", F.col("recent_rows") - F.col("previous_rows"))


def video_cross_country_lag(videos: DataFrame) -> DataFrame:
    """How long a video took to reach each further country after it first trended anywhere.

    Per (video, country) the first trending day is an aggregate; the
    per-video window then spans one row per country. Only videos that
    trended in two or more countries are kept; the junk id is left out.
    """
    rows = videos.where(F.col("video_id").isNotNull() & (F.col("video_id") != "#NAME?")).select(
        "video_id", "country", trending_day().alias("day")).where(F.col("day").isNotNull())
    firsts = rows.groupBy("video_id", "country").agg(F.min("day").alias("first_day"))
    w = Window.partitionBy("video_id")
    firsts = firsts.withColumn("first_anywhere", F.min("first_day").over(w)).withColumn(
        "n_countries", F.count(F.lit(1)).over(w))
    return firsts.where(F.col("n_countries") >= 2).select(
        "video_id", "country", "first_day",
        F.datediff("first_day", "first_anywhere").cast("long").alias("lag_days"))


def keyword_burst_days(videos: DataFrame, factor: float = 3.0, days: int = 7) -> DataFrame:
    """Days on which a keyword's occurrences in a country jump above ``factor`` times its recent average.

    The average is over the ``days`` calendar days before, counting days
    without occurrences as zero; only keywords that occurred in at least
    one of those days qualify. The window runs per (keyword, country) over
    its days, so a group holds at most one row per trending day.
    """
    rows = explode_keywords(videos.select("country", "tags", trending_day().alias("day"))).where(
        F.col("day").isNotNull())
    daily = rows.groupBy("tag", "country", "day").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("tag", "country").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    daily = daily.withColumn("previous", F.coalesce(F.sum("occurrences").over(w), F.lit(0)))
    average = F.col("previous") / F.lit(float(days))
    return daily.where((F.col("previous") > 0) & (F.col("occurrences") > F.lit(factor) * average)).select(
        "tag", "country", "day", "occurrences", average.alias("previous_average"))
