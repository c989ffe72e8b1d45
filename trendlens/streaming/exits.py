"""Live alerts for videos that have left a country's chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.columns import trending_day
from trendlens.plans.activity import JUNK_ID, MICROS_PER_DAY, late_flag
from trendlens.streaming.feeds import feed_stream, read_batches, run_batches

#: Alerts have an ``alerted_at``; the other rows are the stays that are open after the batch, with their days.
EXIT_SCHEMA = "country string, video_id string, first_day date, last_day date, alerted_at timestamp, days array<int>, clock timestamp"


def _due(last_day: Column, absent_days: int, grace_hours: int) -> Column:
    """When no row in time can fill the ``absent_days`` after ``last_day`` (days since 1970) any more."""
    return F.timestamp_micros((last_day + 1 + absent_days).cast("long") * MICROS_PER_DAY + grace_hours * 3_600_000_000)


def chart_exits(spark: SparkSession, landing: str, out: str, checkpoint: str, absent_days: int = 2, grace_hours: int = 72) -> DataFrame:
    """Alerts for videos without a row in their country for ``absent_days`` days in a row; returns all alerts.

    The latest delivery is the clock. Once it has passed ``grace_hours`` after the
    missing days, no row on time can fill them, so an alert is final and doesn't
    depend on how rows were cut into batches. Each batch takes over the stays that
    the batch before left open, adds its own days, and closes every stay that is
    due, whether or not the video has new rows. Rows arrive in order of delivery.
    """
    keys = ["country", "video_id"]

    def step(batch: DataFrame, batch_id: int) -> DataFrame:
        before = read_batches(spark, out, EXIT_SCHEMA).where((F.col("batch_id") == batch_id - 1) & F.col("days").isNotNull())
        rows = batch.where(F.col("video_id") != JUNK_ID).withColumn("day", trending_day()).where("day is not null")
        rows = rows.where(~late_flag(F.col("day"), F.col("ingested_at"), grace_hours)).select(*keys, F.unix_date("day").alias("day"))
        clock = max(filter(None, [batch.agg(F.max("ingested_at")).first()[0], before.agg(F.max("clock")).first()[0]]), default=None)
        now = F.lit(clock).cast("timestamp")
        stays = rows.union(before.select(*keys, F.explode("days"))).groupBy(*keys).agg(F.array_sort(F.collect_set("day")).alias("days"))
        following = lambda day, i: F.coalesce(F.get("days", i + 1), F.lit(1 << 30))
        last_days = F.filter("days", lambda day, i: (following(day, i) - day > absent_days) & (_due(day, absent_days, grace_hours) <= now))
        stays = stays.withColumn("ends", last_days)
        began = lambda end, i: F.array_min(F.filter("days", lambda day: (day <= end) & ((i == 0) | (day > F.get("ends", i - 1)))))
        alerts = stays.select(*keys, F.explode(F.transform("ends", lambda end, i: F.struct(began(end, i).alias("first"), end.alias("last")))).alias("stay"))
        alerted_at = _due(F.col("stay.last"), absent_days, grace_hours)
        alerts = alerts.select(*keys, F.date_from_unix_date("stay.first").alias("first_day"), F.date_from_unix_date("stay.last").alias("last_day"), alerted_at.alias("alerted_at"))
        left = F.filter("days", lambda day: day > F.coalesce(F.array_max("ends"), F.lit(-1 << 30)))
        still_open = stays.select(*keys, left.alias("days"), now.alias("clock")).where(F.size("days") > 0)
        return alerts.unionByName(still_open, allowMissingColumns=True)

    run_batches(feed_stream(spark, landing), out, checkpoint, step)
    return read_batches(spark, out, EXIT_SCHEMA).where("alerted_at is not null").select(*keys, "last_day", "first_day", "alerted_at")
