"""Activity, spread and quality jobs against results worked out by hand.

The rows are made up for these tests.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import types as T

from tests.compare import normalise
from trendlens.plans import activity, quality
from trendlens.schema import FEED_FIELDS


def feb(day: int) -> date:
    return date(2026, 2, day)


# country, video, channel, tags, trending day in February, views, published, delivered
ROWS = [
    ("US", "v1", "A", "x|y", 1, 10, date(2026, 1, 30), 1),
    ("US", "v1", "A", "x|y", 2, 20, date(2026, 1, 30), 2),
    ("US", "v1", "A", "x|y", 4, 15, date(2026, 1, 30), 6),
    ("GB", "v1", "A", "x", 7, 5, date(2026, 1, 31), 7),
    ("GB", "v2", "B", "y", 9, None, None, 9),
    ("GB", "#NAME?", "B", "y|y", 10, 1, None, 10),
    ("US", "v2", "B", None, 15, 7, feb(14), 15),
]


@pytest.fixture(scope="module")
def videos(spark):
    rows = [(country, video, channel, tags, f"26.{day:02}.02", views, published and datetime(*published.timetuple()[:3], 12),
             datetime(2026, 2, delivered, 12)) for country, video, channel, tags, day, views, published, delivered in ROWS]
    return spark.createDataFrame(rows, "country string, video_id string, channel_title string, tags string, trending_date string, "
                                       "views long, publish_time timestamp, ingested_at timestamp")


EXPECTED = {
    "video_trending_runs": [
        ("US", "v1", 3, 3, feb(1), feb(4), 20), ("GB", "v1", 1, 1, feb(7), feb(7), 5), ("GB", "v2", 1, 1, feb(9), feb(9), None),
        ("GB", "#NAME?", 1, 1, feb(10), feb(10), 1), ("US", "v2", 1, 1, feb(15), feb(15), 7)],
    "days_to_first_trend": [
        ("US", "v1", feb(1), date(2026, 1, 30), 2), ("GB", "v1", feb(7), date(2026, 1, 31), 7), ("US", "v2", feb(15), feb(14), 1)],
    "daily_country_activity": [
        (feb(1), "US", 1, 1, 10, 0), (feb(2), "US", 1, 1, 20, 0), (feb(4), "US", 1, 1, 15, 1), (feb(7), "GB", 1, 1, 5, 0),
        (feb(9), "GB", 1, 1, None, 0), (feb(10), "GB", 1, 1, 1, 0), (feb(15), "US", 1, 1, 7, 0)],
    "keyword_spread": [("x", feb(1), 2, 2), ("y", feb(1), 2, 1)],
    "channel_momentum_by_country": [("US", "A", 0, 2, -2), ("US", "B", 1, 0, 1), ("GB", "A", 1, 0, 1), ("GB", "B", 2, 0, 2)],
    "video_cross_country_lag": [
        ("v1", "US", feb(1), 0), ("v1", "GB", feb(7), 6), ("v2", "GB", feb(9), 0), ("v2", "US", feb(15), 6)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_activity(videos, name):
    assert normalise(getattr(activity, name)(videos).collect()) == normalise(EXPECTED[name])


def test_burst_days(videos):
    # On 4 February x and y had two occurrences in the week before: 1 is not above 4 * 2/7.
    assert normalise(activity.keyword_burst_days(videos, factor=4.0).collect()) == normalise(
        [("x", "US", feb(2), 1, 1 / 7), ("y", "US", feb(2), 1, 1 / 7), ("y", "GB", feb(10), 2, 1 / 7)])


@pytest.fixture(scope="module")
def deliveries(spark):
    first, later = datetime(2026, 2, 1, 12), datetime(2026, 2, 2, 12)
    row = dict.fromkeys(name for name, _ in FEED_FIELDS) | {
        "video_id": "v1", "trending_date": "26.01.02", "title": "t", "views": 5, "source_file": "USvideos.csv", "ingested_at": first}
    rows = [
        row, row, row | {"views": 6, "ingested_at": later},
        # The same values in other columns are another version.
        row | {"title": None, "channel_title": "t"},
        row | {"video_id": "#NAME?", "video_error_or_removed": True},
    ]
    schema = T.StructType([T.StructField(name, kind) for name, kind in FEED_FIELDS] + [T.StructField("country", T.StringType())])
    return spark.createDataFrame([r | {"country": "US"} for r in rows], schema)


def test_duplicates(deliveries):
    assert normalise(quality.appearance_duplicates(deliveries).collect()) == normalise(
        [("US", "v1", "26.01.02", 4, 3, datetime(2026, 2, 1, 12), datetime(2026, 2, 2, 12))])


def test_quality_profile(deliveries):
    got = quality.quality_profile(deliveries).first().asDict()
    assert got == {"country": "US", "n_rows": 5, "n_repeat_rows": 1, "n_junk_video_id": 1, "n_null_tags": 5, "n_null_trending_date": 0,
                   "n_null_views": 0, "n_null_likes": 5, "n_null_dislikes": 5, "n_null_comment_count": 5, "n_removed": 1}
