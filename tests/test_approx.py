"""Approximate statistics stay within their stated error of the exact values."""

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from trendlens.operators.totals import explode_keywords
from trendlens.plans import approx
from trendlens.sources.trending import read_trending_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(spark, request):
    return read_trending_rows(spark, data_dir(request.param))


def test_distinct_videos_per_keyword(feed):
    kw = explode_keywords(feed.select("country", "video_id", "tags"))
    exact = {(r[0], r[1]): r[2] for r in kw.groupBy("country", "tag").agg(F.countDistinct("video_id")).collect()}
    est = {(r[0], r[1]): r[2] for r in approx.distinct_videos_per_keyword(feed).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= max(0.1 * v, 2) for k, v in exact.items())


def test_distinct_channels(feed):
    exact = {r[0]: r[1] for r in feed.groupBy("country").agg(F.countDistinct("channel_title")).collect()}
    est = {r[0]: r[1] for r in approx.distinct_channels_by_country(feed).collect()}
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_distinct_keywords_per_day(feed):
    kw = explode_keywords(feed.select("trending_date", "country", "tags"))
    exact = {(r[0], r[1]): r[2] for r in kw.groupBy("trending_date", "country").agg(F.countDistinct("tag")).collect()}
    est = {(r[0], r[1]): r[2] for r in approx.distinct_keywords_by_country_day(feed).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.1 * v for k, v in exact.items())


def test_quantiles_by_rank(feed):
    values = {}
    for r in feed.where(F.col("views").isNotNull()).select("country", "views").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.views_quantiles_by_country(feed).collect():
        vs = values[r["country"]]
        n = len(vs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in vs
            assert sum(v <= got for v in vs) >= int((q - 0.01) * n)
            assert sum(v >= got for v in vs) >= int((1 - q - 0.01) * n)


def test_heavy_hitters(feed):
    kw = explode_keywords(feed.select("tags"))
    total = kw.count()
    shares = {r[0]: r[1] / total for r in kw.groupBy("tag").count().collect()}
    got = {r["tag"]: r["est_share"] for r in approx.heavy_hitter_keywords(feed).collect()}
    assert {t for t, s in shares.items() if s >= 0.005} <= set(got)
    assert all(shares[t] >= 0.004 and abs(s - shares[t]) <= 0.1 * shares[t] for t, s in got.items())
