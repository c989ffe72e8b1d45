"""Streaming sources, sinks and the live jobs over the trending feed.

Sources are folders that files land in: Parquet files of the typed feed,
or raw country CSV files. Every job runs with a checkpoint folder, so it
can be stopped at any point and started again with the same folders; the
file source's log then resumes after the last committed file.

Each micro-batch stores what it adds, such as its own sums, in a folder
named after its batch id. A batch that is repeated after a failure replaces
its own folder, so it counts once. Reading a job's result adds the batches
up. No state is kept between batches, hence rows count however late they
come, and a wrong date in one row can't close the days of others.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.columns import country_from_file, file_name_as_written, trending_day
from trendlens.operators.ranking import top_k
from trendlens.operators.totals import KEYWORD_MEASURES, explode_keywords, measure_expr, with_score
from trendlens.plans.activity import late_flag
from trendlens.schema import FEED_COLUMNS, FEED_SCHEMA, VIDEO_COLUMNS
from trendlens.sources.csv_files import load_trending


def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The typed feed as a stream of Parquet files landing in ``folder``, with ``country``."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(folder).withColumn("country", country_from_file("source_file"))


def run_batches(stream: DataFrame, out: str, checkpoint: str, part: Callable[[DataFrame, int], DataFrame]) -> None:
    """Process all landed files and store what ``part`` makes of each micro-batch and its id."""

    def store(batch: DataFrame, batch_id: int) -> None:
        part(batch, batch_id).write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    query = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_batches(spark: SparkSession, out: str, schema: str | T.StructType) -> DataFrame:
    """What all batches have stored, with their ``batch_id``; no rows before the first one."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = T.StructType([*fields.fields, T.StructField("batch_id", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], full)


# --- live jobs ----------------------------------------------------------------------------


def ingest_csv(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Append every newly landed country file to a typed Parquet table, exactly once.

    The stream tells which files are new; they are then read as a folder of
    country files is, several at a time.
    """

    def load(batch: DataFrame, _: int) -> DataFrame:
        names = [r[0] for r in batch.select("file_name").distinct().collect()]  # one row per new file
        return load_trending(spark, [os.path.join(landing, name) for name in names])

    lines = spark.readStream.text(landing).select(file_name_as_written().alias("file_name"))
    run_batches(lines, table, checkpoint, load)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed table written by ``ingest_csv``."""
    return spark.read.parquet(table).select(*VIDEO_COLUMNS, "country")


KEYWORD_TOTALS_SCHEMA = ("country string, tag string, total_views long, total_trending long, total_score long, "
                         "total_likes long, total_dislikes long")


def keyword_totals(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Running per-(country, keyword) totals of the feed; returns the totals so far."""
    def sums(batch: DataFrame, _: int) -> DataFrame:
        rows = with_score(batch.select("country", "tags", "views", "likes", "dislikes", "comment_count",
                                       "comments_disabled"))
        return explode_keywords(rows).groupBy("country", "tag").agg(
            *[measure_expr(m).alias(o) for o, m in KEYWORD_MEASURES.items()])

    run_batches(feed_stream(spark, landing), out, checkpoint, sums)
    return read_batches(spark, out, KEYWORD_TOTALS_SCHEMA).groupBy("country", "tag").agg(
        *[F.sum(o).cast("long").alias(o) for o in ("total_views", "total_trending", "total_score", "total_likes",
                                                   "total_dislikes")])


def channel_appearances(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Running appearance count per (country, channel)."""
    keys = ("country", "channel_title")
    run_batches(feed_stream(spark, landing), out, checkpoint,
                lambda batch, _: batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("country_wise_count")))
    parts = read_batches(spark, out, "country string, channel_title string, country_wise_count long")
    return parts.groupBy(*keys).agg(F.sum("country_wise_count").cast("long").alias("country_wise_count"))


def hourly_ingest_counts(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Rows, views and distinct videos delivered per country in each UTC hour.

    Batches store counts per hour, country and video, so that a video in
    several batches of an hour counts once.
    """
    def counts(batch: DataFrame, _: int) -> DataFrame:
        return batch.groupBy(F.window("ingested_at", "1 hour").alias("w"), "country", "video_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("views").cast("long").alias("total_views")).select(
            F.col("w.start").alias("window_start"), "country", "video_id", "n_rows", "total_views")

    run_batches(feed_stream(spark, landing), out, checkpoint, counts)
    parts = read_batches(
        spark, out, "window_start timestamp, country string, video_id string, n_rows long, total_views long")
    return parts.groupBy("window_start", "country").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("total_views").cast("long").alias("total_views"),
        F.countDistinct("video_id").alias("n_distinct_videos"),
    )


def _days(feed: DataFrame, grace_hours: int) -> DataFrame:
    """Rows with a readable day, and whether they arrived more than ``grace_hours`` after its end (UTC)."""
    rows = feed.withColumn("day", trending_day()).where(F.col("day").isNotNull())
    return rows.withColumn("_late", late_flag(F.col("day"), F.col("ingested_at"), grace_hours))


def daily_top_keyword_late(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           grace_hours: int = 72) -> DataFrame:
    """Most liked keyword per (day, country) over rows that arrived on time.

    A row is on time when it arrives at most ``grace_hours`` after the end
    of its day (UTC); later rows are dropped here and counted by
    ``late_rows``.
    """
    keys = ("day", "country", "tag")

    def sums(batch: DataFrame, _: int) -> DataFrame:
        rows = _days(batch, grace_hours).where(~F.col("_late")).select("day", "country", "tags", "likes")
        return explode_keywords(rows).groupBy(*keys).agg(F.sum("likes").cast("long").alias("total_likes"))

    run_batches(feed_stream(spark, landing), out, checkpoint, sums)
    totals = read_batches(spark, out, "day date, country string, tag string, total_likes long").groupBy(*keys).agg(
        F.sum("total_likes").cast("long").alias("total_likes"))
    return top_k(totals, "total_likes", 1, tie=["tag"], per=["day", "country"]).select(
        "day", "country", "tag", "total_likes")


def late_rows(spark: SparkSession, landing: str, out: str, checkpoint: str, grace_hours: int = 72) -> DataFrame:
    """Per (day, country): rows that arrived after the lateness bound, and the last such arrival."""
    def counts(batch: DataFrame, _: int) -> DataFrame:
        return _days(batch, grace_hours).where(F.col("_late")).groupBy("day", "country").agg(
            F.count(F.lit(1)).alias("n_late"), F.max("ingested_at").alias("last_ingested_at"))

    run_batches(feed_stream(spark, landing), out, checkpoint, counts)
    parts = read_batches(spark, out, "day date, country string, n_late long, last_ingested_at timestamp")
    return parts.groupBy("day", "country").agg(
        F.sum("n_late").cast("long").alias("n_late"), F.max("last_ingested_at").alias("last_ingested_at"))


def dedup_rows(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Drop repeated deliveries of identical rows (all 16 columns), however late they come.

    Identical rows have the same delivery time, so a batch is compared only
    with the stored rows between its first and last one.
    """
    def unseen(batch: DataFrame, batch_id: int) -> DataFrame:
        first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        stored = read_batches(spark, table, FEED_SCHEMA).where(F.col("batch_id") < batch_id)
        near = stored.where(F.col("ingested_at").between(F.lit(first), F.lit(last)) | F.col("ingested_at").isNull())
        return batch.select(*FEED_COLUMNS).subtract(near.select(*FEED_COLUMNS))

    run_batches(feed_stream(spark, landing), table, checkpoint, unseen)
    return read_batches(spark, table, FEED_SCHEMA).select(*FEED_COLUMNS)


BREAKOUT_SCHEMA = "country string, video_id string, alerted_at timestamp, views long"


def video_breakouts(spark: SparkSession, landing: str, out: str, checkpoint: str, min_views: int = 1_000_000) -> DataFrame:
    """One alert per (country, video), when a delivered row first has ``min_views`` views; returns all alerts.

    Rows arrive in order of delivery. A batch raises only alerts that no
    earlier batch has raised, so nobody is alerted twice.
    """
    keys = ["country", "video_id"]

    def alerts(batch: DataFrame, batch_id: int) -> DataFrame:
        reached = batch.where((F.col("video_id") != "#NAME?") & (F.col("views") >= min_views))
        first = reached.groupBy(*keys).agg(F.min(F.struct("ingested_at", "views")).alias("first")).select(
            *keys, F.col("first.ingested_at").alias("alerted_at"), "first.views")
        raised = read_batches(spark, out, BREAKOUT_SCHEMA).where(F.col("batch_id") < batch_id)
        return first.join(raised, keys, "left_anti")

    run_batches(feed_stream(spark, landing), out, checkpoint, alerts)
    return read_batches(spark, out, BREAKOUT_SCHEMA).drop("batch_id")
