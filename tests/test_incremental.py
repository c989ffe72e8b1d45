"""Batch-by-batch jobs: restart safety, idempotent merges, partition replacement."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir, duck, duck_rows, spark_rows
from trendlens.plans import incremental
from trendlens.plans.reports import build
from trendlens.plans.tables_sql import KEYWORD_TOTALS_BY_COUNTRY_SQL
from trendlens.sources.trending import read_trending_rows


@pytest.fixture(scope="module")
def feed(spark):
    return read_trending_rows(spark, data_dir("sf0.001"))


def test_keyword_totals_resume_without_double_counting(spark, feed, scratch):
    """A run in the middle of a day, a part left out by a stop, and a run with nothing new."""
    root = os.path.join(scratch, "kw-state")
    times = sorted(r[0] for r in feed.select("ingested_at").collect())
    incremental.incremental_keyword_totals(feed.where(F.col("ingested_at") <= F.lit(times[len(times) // 2])), root)
    lost = incremental.batch_days(feed)[2]
    os.rename(os.path.join(root, f"ingest_day={lost}"), os.path.join(scratch, "lost-part"))
    incremental.incremental_keyword_totals(feed, root)
    again = incremental.incremental_keyword_totals(feed, root)
    expected = duck_rows(duck(data_dir("sf0.001")), KEYWORD_TOTALS_BY_COUNTRY_SQL)
    assert spark_rows(again) == expected


def test_latest_stats_do_not_depend_on_batches(feed, scratch):
    root = os.path.join(scratch, "latest")
    once = incremental.video_latest_stats(feed, os.path.join(scratch, "latest-once"))
    middle = incremental.batch_days(feed)[20]
    incremental.video_latest_stats(feed.where(incremental.utc_date("ingested_at") <= F.lit(middle)), root)
    assert spark_rows(incremental.video_latest_stats(feed, root)) == spark_rows(once)


def test_days_without_keywords_are_read_once(spark, feed, scratch):
    """A day whose rows have no tags leaves no part, yet later runs don't read from it on again."""
    root = os.path.join(scratch, "untagged")
    first, *_, last = incremental.batch_days(feed)
    rows = feed.withColumn("tags", F.when(incremental.utc_date("ingested_at") != F.lit(first), F.col("tags")))
    before = spark_rows(incremental.incremental_keyword_totals(rows, root))
    read = []

    def part(pending):
        read.extend(r[0] for r in pending.select("ingest_day").distinct().collect())
        return pending.select("ingest_day", *[F.lit(None).cast(f.dataType).alias(f.name) for f in incremental.KEYWORD_STATE_SCHEMA]).limit(0)

    incremental.add_batches(rows, root, incremental.KEYWORD_STATE_SCHEMA, part)
    assert before and read == [last]
