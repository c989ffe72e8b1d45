"""Incremental batch jobs over the feed, one ingest day at a time.

A batch is every row delivered on one UTC day (the date of
``ingested_at``). Running totals are
stored as one part per batch, in a table partitioned by ingest day:

    <root>/ingest_day=<day>/   what the rows of that day add

Reading adds the parts up. A part is written whole or not at all, and
writing it again replaces it, so a run that stops anywhere can be repeated
and counts nothing twice. Days that add nothing are listed in a table beside it,
``<root>-empty-days``. Each run reads only the days that are in neither and the
newest one that is, which may have had more rows since.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.columns import trending_day
from trendlens.operators.totals import KEYWORD_MEASURES, keyword_totals, with_score
from trendlens.plans.activity import utc_date
from trendlens.schema import FEED_COLUMNS

def with_ingest_day(feed: DataFrame) -> DataFrame:
    return feed.withColumn("ingest_day", utc_date("ingested_at"))


def batch_days(feed: DataFrame) -> list[datetime.date]:
    """The distinct ingest days of the feed, in order (one small row per day)."""
    days = with_ingest_day(feed.select("ingested_at")).select("ingest_day").distinct()
    return sorted(r["ingest_day"] for r in days.collect())


def stored_parts(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All parts under ``root``, each row with its ingest day; no rows before the first run."""
    full = T.StructType([*schema.fields, T.StructField("ingest_day", T.DateType(), True)])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], full)


def add_batches(feed: DataFrame, root: str, schema: T.StructType, part: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store the parts of all pending ingest days and return every stored part.

    ``part`` turns feed rows with ``ingest_day`` into what each day adds,
    one group per day.
    """
    spark = feed.sparkSession
    empty_days = f"{root.rstrip('/')}-empty-days"
    stored = lambda: {r[0] for r in stored_parts(spark, root, schema).select("ingest_day").distinct().collect()}
    empty = {r[0] for r in stored_parts(spark, empty_days, T.StructType([])).distinct().collect()}
    done = sorted(stored() | empty)
    pending = sorted({*batch_days(feed)} - {*done[:-1]})
    if pending:
        start = datetime.datetime.combine(pending[0], datetime.time(), datetime.timezone.utc)
        rows = with_ingest_day(feed.where(F.col("ingested_at") >= F.lit(start))).where(F.col("ingest_day").isin(pending))
        (part(rows).select(*schema.fieldNames(), "ingest_day").repartitionByRange("ingest_day", *schema.fieldNames()[:2])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_day").parquet(root))
        if nothing := {*pending} - stored() - empty:
            spark.createDataFrame([(day,) for day in nothing], "ingest_day date").coalesce(1).write.mode("append").parquet(empty_days)
    return stored_parts(spark, root, schema)


# --- daily append ---------------------------------------------------------------------


def append_days(feed: DataFrame, table_path: str, days: Sequence[datetime.date] | None = None) -> None:
    """Write the rows of the given ingest days (all when None) into ``table_path``.

    The table is partitioned by ``ingest_day``; dynamic partition overwrite
    replaces exactly the days being written, so rerunning a day replaces it
    instead of adding its rows again. Range-partitioning on the delivery
    time keeps each day in few files while splitting a heavy day over
    several tasks.
    """
    rows = with_ingest_day(feed)
    if days is not None:
        rows = rows.where(F.col("ingest_day").isin(list(days)))
    n = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.select(*FEED_COLUMNS, "country", "ingest_day")
     .repartitionByRange(n, "ingest_day", "ingested_at")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_day")
     .parquet(table_path))


def read_appended(spark: SparkSession, table_path: str, feed_schema: T.StructType) -> DataFrame:
    schema = T.StructType(list(feed_schema.fields) + [T.StructField("ingest_day", T.DateType(), True)])
    return spark.read.schema(schema).parquet(table_path)


# --- keyword totals -----------------------------------------------------------------------

KEYWORD_STATE_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType(), True), T.StructField("tag", T.StringType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in KEYWORD_MEASURES]
)


def incremental_keyword_totals(feed: DataFrame, root: str) -> DataFrame:
    """Keyword totals per country, kept batch by batch under ``root``.

    A sum of the days' sums skips NULL ones, so a total is NULL only when
    every contributing value was NULL.
    """
    def part(rows: DataFrame) -> DataFrame:
        scored = with_score(rows.select("ingest_day", "country", "tags", "views", "likes", "dislikes",
                                        "comment_count", "comments_disabled"))
        return keyword_totals(scored, ("country", "tag", "ingest_day"))

    parts = add_batches(feed, root, KEYWORD_STATE_SCHEMA, part)
    return parts.groupBy("country", "tag").agg(*[F.sum(c).cast("long").alias(c) for c in KEYWORD_MEASURES])


# --- latest video counters -----------------------------------------------------------------

LATEST_STATE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType(), True),
    T.StructField("video_id", T.StringType(), True),
    T.StructField("last_day", T.DateType(), True),
    T.StructField("views", T.LongType(), True),
    T.StructField("likes", T.LongType(), True),
    T.StructField("dislikes", T.LongType(), True),
    T.StructField("comment_count", T.LongType(), True),
    T.StructField("last_ingested_at", T.TimestampType(), True),
])


def latest_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """The greatest row by (day, ingested_at, views) of each key, whatever order the rows come in."""
    names = LATEST_STATE_SCHEMA.fieldNames()[2:]
    order = ["last_day", "last_ingested_at", "views", "likes", "dislikes", "comment_count"]
    return rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_b")).select(
        *keys, *[F.col(f"_b.{c}").alias(c) for c in names])


def video_latest_stats(feed: DataFrame, root: str) -> DataFrame:
    """Latest counters per (country, video), upserted batch by batch under ``root``."""
    def part(rows: DataFrame) -> DataFrame:
        days = rows.where(F.col("video_id").isNotNull()).select(
            "ingest_day", "country", "video_id", trending_day().alias("last_day"), "views", "likes", "dislikes",
            "comment_count", F.col("ingested_at").alias("last_ingested_at")).where(F.col("last_day").isNotNull())
        return latest_rows(days, "country", "video_id", "ingest_day")

    return latest_rows(add_batches(feed, root, LATEST_STATE_SCHEMA, part), "country", "video_id")
