"""Live jobs over small made-up rows that land in several steps."""

import datetime as dt
import os

import pytest

from trendlens.schema import FEED_COLUMNS, FEED_SCHEMA
from trendlens.streaming import exits, feeds


def row(day, hour, likes, tag="a", video="v1", views=10):
    """A delivered row; ``hour`` counts from 2026-05-01 00:00 UTC."""
    at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    values = {"video_id": video, "trending_date": day, "tags": tag, "views": views, "likes": likes,
              "source_file": "USvideos.csv", "ingested_at": at}
    return tuple(values.get(c) for c in FEED_COLUMNS)


@pytest.fixture
def landing(spark, tmp_path):
    def land(*rows):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        return str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint")

    return land


def test_a_far_date_closes_no_other_day(spark, landing):
    feeds.daily_top_keyword_late(spark, *landing(row("62.01.05", 1, 5), row("26.01.05", 2, 3)))
    got = feeds.daily_top_keyword_late(spark, *landing(row("26.02.05", 30, 4, "b"), row("26.01.05", 31, 9, "c"), row("26.01.05", 400, 99)))
    found = {str(r["day"]): (r["tag"], r["total_likes"]) for r in got.collect()}
    assert found == {"2062-05-01": ("a", 5), "2026-05-01": ("c", 9), "2026-05-02": ("b", 4)}


def test_hours_count_rows_that_come_behind(spark, landing):
    feeds.hourly_ingest_counts(spark, *landing(row("26.01.05", 50, 1), row("26.01.05", 1, 1)))
    got = feeds.hourly_ingest_counts(spark, *landing(row("26.01.05", 1, 2), row("26.01.05", 1, 2, video="v2")))
    assert sorted((r["n_rows"], r["total_views"], r["n_distinct_videos"]) for r in got.collect()) == [(1, 10, 1), (3, 30, 2)]


def test_repeated_rows_are_stored_once(spark, landing):
    again = row("26.01.05", 1, 1)
    feeds.dedup_rows(spark, *landing(again, again, row("26.01.05", 2, 1)))
    got = feeds.dedup_rows(spark, *landing(again, row("26.01.05", 1, 7)))
    assert sorted((r["ingested_at"].hour, r["likes"]) for r in got.collect()) == [(1, 1), (1, 7), (2, 1)]
    assert sorted(os.listdir(landing(again)[1])) == ["batch_id=0", "batch_id=1"]


def test_a_breakout_is_raised_once(spark, landing):
    feeds.video_breakouts(spark, *landing(row("26.01.05", 1, 1, views=999_999), row("26.01.05", 2, 1, video="v2", views=1_000_000)))
    got = feeds.video_breakouts(spark, *landing(row("26.01.05", 4, 1, views=3_000_000), row("26.01.05", 3, 1, views=2_000_000),
                                                row("26.01.05", 5, 1, video="v2", views=5_000_000), row("26.01.05", 5, 1, video="v3", views=None)))
    assert sorted((r["video_id"], r["alerted_at"].hour, r["views"]) for r in got.collect()) == [("v1", 3, 2_000_000), ("v2", 2, 1_000_000)]


def test_exits_need_no_further_row_of_the_video(spark, landing):
    """v1 leaves after 1 May and comes back on the 5th; v2 is missing for one day only; a late row fills nothing."""
    exits.chart_exits(spark, *landing(row("26.01.05", 1, 1), row("26.01.05", 2, 1, video="v2"), row("26.03.05", 50, 1, video="v2")))
    got = exits.chart_exits(spark, *landing(row("26.05.05", 100, 1), row("26.02.05", 121, 1), row("26.05.05", 144, 1, video="v3")))
    assert sorted((r["video_id"], r["first_day"].day, r["last_day"].day, r["alerted_at"].day) for r in got.collect()) == [("v1", 1, 1, 7)]
    got = exits.chart_exits(spark, *landing(row("26.09.05", 192, 1, video="v3")))
    assert sorted((r["video_id"], r["first_day"].day, r["last_day"].day, r["alerted_at"].day) for r in got.collect()) == [("v1", 1, 1, 7), ("v2", 1, 3, 9)]
