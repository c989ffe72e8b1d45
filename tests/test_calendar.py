"""Trending-day parsing and streaks on made-up rows with gaps, repeats and unreadable dates."""

import datetime

from trendlens.functions.columns import trending_day
from trendlens.plans.activity import trending_streaks


def test_trending_day_reads_yy_dd_mm_and_rejects_the_rest(spark):
    cases = [("26.05.01", datetime.date(2026, 1, 5)), ("26.31.12", datetime.date(2026, 12, 31)),
             ("26.31.02", None), ("26.5.01", None), ("2026.05.01", None), ("abc", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "trending_date string")
    got = [r["day"] for r in df.select(trending_day().alias("day")).collect()]
    assert got == [d for _, d in cases]


def test_streaks(spark):
    rows = [
        ("US", "v1", "26.01.01"), ("US", "v1", "26.02.01"), ("US", "v1", "26.02.01"),  # repeat
        ("US", "v1", "26.04.01"), ("US", "v1", "26.31.02"), ("US", "v1", None),      # gap, unreadable
        ("GB", "v1", "26.31.01"), ("GB", "v1", "26.01.02"),                          # across a month
        ("US", None, "26.01.01"),                                                    # no video
    ]
    df = spark.createDataFrame(rows, "country string, video_id string, trending_date string")
    got = sorted(tuple(r) for r in trending_streaks(df).collect())
    d = datetime.date
    assert got == sorted([
        ("US", "v1", d(2026, 1, 1), d(2026, 1, 2), 2),
        ("US", "v1", d(2026, 1, 4), d(2026, 1, 4), 1),
        ("GB", "v1", d(2026, 1, 31), d(2026, 2, 1), 2),
    ])
