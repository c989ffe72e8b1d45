"""Physical plans: built-in expressions only, top-k pushed into the shuffle, pruned scans."""

import pytest

from tests.compare import data_dir
from trendlens.operators.ranking import positions
from trendlens.plans.reports import build
from trendlens.sources.trending import read_trending_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feed(spark):
    return read_trending_rows(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", ["top5_keywords_score_by_country", "top_tag_by_views", "daily_top_keyword_global"])
def test_no_python_in_reports(feed, name):
    text = plan(build(feed, name))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_global_top_k_is_take_ordered(feed):
    assert "TakeOrderedAndProject" in plan(build(feed, "top5_keywords_score_global"))


def test_grouped_top_k_limits_before_the_shuffle(spark, feed):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(build(feed, "top5_keywords_score_by_country"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert text.count("WindowGroupLimit") == 2


def test_scan_reads_only_needed_columns(feed):
    text = plan(build(feed, "top_channel_global"))
    scan = [line for line in text.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "ReadSchema: struct<channel_title:string>" in scan


def test_numbering_shuffles_the_rows_once(spark):
    totals = spark.range(1000).selectExpr("cast(id % 3 as string) as country", "cast(id as string) as tag", "id % 50 as total")
    numbered = positions(totals, "total", ["tag"], ["country"])
    numbered.collect()
    final = plan(numbered).split("== Initial Plan ==")[0]
    # The sorted rows are read back from their table and don't move again.
    assert "BroadcastHashJoin" in final and "Exchange hashpartitioning" not in final
