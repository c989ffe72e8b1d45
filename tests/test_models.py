"""Learning jobs: held-out accuracy, forecast quality, topic assignment."""

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from trendlens.plans import models
from trendlens.sources.trending import read_trending_rows


@pytest.fixture(scope="module")
def feed(spark):
    return read_trending_rows(spark, data_dir("sf0.01"))


def test_classifier_beats_the_majority_label(feed):
    predictions = models.category_classifier(feed)
    accuracy, majority = models.classifier_accuracy(predictions)
    assert accuracy >= 0.7
    assert accuracy >= majority + 0.3
    ids = [r["video_id"] for r in predictions.select("video_id").collect()]
    assert ids and all(i.endswith(("A", "E")) for i in ids)
    trained = set(r["label"] for r in models.video_labels(feed).where(
        ~models.is_test_video(F.col("video_id"))).select("label").distinct().collect())
    assert {r["predicted_category_id"] for r in predictions.collect()} <= trained


def test_labels_break_ties_by_smallest_category(spark):
    rows = spark.createDataFrame(
        [("vA", 3), ("vA", 1), ("vA", 3), ("vA", 1), ("vB", None), ("#NAME?", 5)],
        "video_id string, category_id long")
    assert {tuple(r) for r in models.video_labels(rows).collect()} == {("vA", 1)}


def test_forecast_beats_persistence(feed):
    f = models.next_day_views(feed).where(
        F.col("held_out") & F.col("actual_views").isNotNull() & (F.col("actual_views") > 0))
    err = f.select(
        F.avg(F.abs(F.col("forecast_views") - F.col("actual_views")) / F.col("actual_views")).alias("model"),
        F.avg(F.abs(F.col("views") - F.col("actual_views")) / F.col("actual_views")).alias("flat"),
    ).first()
    assert err["model"] < err["flat"]


def test_forecast_leaves_the_junk_id_out(spark):
    rows = spark.createDataFrame(
        [("US", "vA", "26.01.05", 10), ("US", "#NAME?", "26.01.05", 20), ("US", None, "26.01.05", 30)],
        "country string, video_id string, trending_date string, views long")
    assert [r["video_id"] for r in models.next_day_views(rows).collect()] == ["vA"]


def test_forecast_is_for_the_next_trending_day(spark):
    rows = spark.createDataFrame(
        [("US", "vB", "26.05.01", 100), ("US", "vB", "26.08.01", 300), ("US", "vA", "26.06.01", 50), ("US", "vA", "26.09.01", 60)],
        "country string, video_id string, trending_date string, views long")
    got = {(r["video_id"], str(r["day"])): (r["forecast_views"], r["next_day"] and str(r["next_day"]), r["actual_views"])
           for r in models.next_day_views(rows).collect()}
    assert got == {
        ("vB", "2026-01-05"): (300, "2026-01-08", 300),  # vB is the only training video: its first-day growth is 3
        ("vB", "2026-01-08"): (300, None, None),
        ("vA", "2026-01-06"): (150, "2026-01-09", 60),
        ("vA", "2026-01-09"): (60, None, None),
    }


def test_topics_cover_every_keyword(feed):
    topics = models.keyword_topics(feed, k=8)
    kw = feed.select(F.explode(F.split(F.replace("tags", F.lit('"'), F.lit("")), r"\|", -1)).alias("t"))
    assert topics.count() == kw.where(F.col("t") != "").distinct().count()
    assert topics.where(F.col("topic").isNotNull()).select("topic").distinct().count() == 8
