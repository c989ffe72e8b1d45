"""Queries without expected-result SQL, checked against plain-Python versions."""


import pytest

from tests.compare import data_dir, duck, duck_rows, spark_rows
from trendlens.operators.leaderboard import leaderboard
from trendlens.plans import quality
from trendlens.plans.reports_sql import ROWS_AND_KEYWORDS
from trendlens.schema import FEED_COLUMNS
from trendlens.sources.trending import read_trending_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(spark, request):
    return read_trending_rows(spark, data_dir(request.param)), request.param


def test_latest_crawl_keeps_the_preferred_row(feed):
    df, _ = feed
    rows = [r.asDict() for r in df.collect()]
    groups = {}
    for r in rows:
        groups.setdefault((r["country"], r["video_id"], r["trending_date"]), []).append(r)

    def rank(r):
        # latest delivery, then most views, then most likes; NULL lowest
        return tuple((v is not None, v if v is not None else 0) for v in (r["ingested_at"], r["views"], r["likes"]))

    got = {(r["country"], r["video_id"], r["trending_date"]): r.asDict()
           for r in quality.appearance_latest_crawl(df).collect()}
    assert got.keys() == groups.keys()
    for key, members in groups.items():
        best = max(rank(m) for m in members)
        chosen = got[key]
        assert rank(chosen) == best
        assert any(all(chosen[c] == m[c] for c in FEED_COLUMNS) for m in members)


ENTITY_SQL = {"channel_title": "channel_title", "video_id": "video_id", "category_id": "CAST(category_id AS VARCHAR)",
              "tag": "tag"}
MEASURE_SQL = {"rows": "count(*)", "views": "CAST(sum(views) AS BIGINT)", "score": "CAST(sum(score) AS BIGINT)"}
SCOPE_SQL = {"none": [], "country": ["country"], "trending_date": ["trending_date"],
             "both": ["country", "trending_date"]}


def leaderboard_sql(entity, measure, scope, k, method):
    keys = SCOPE_SQL[scope]
    part = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ent = ENTITY_SQL[entity]
    src = "keywords" if entity == "tag" else "scored"
    if method == "number":
        pos = f"row_number() OVER ({part} ORDER BY total DESC NULLS LAST, entity ASC NULLS LAST)"
    else:
        pos = f"rank() OVER ({part} ORDER BY total DESC NULLS LAST)"
    country = "country" if "country" in keys else "NULL"
    day = "trending_date" if "trending_date" in keys else "NULL"
    group = ", ".join(keys + [ent])
    return ROWS_AND_KEYWORDS + f"""
    SELECT CAST(country AS VARCHAR), CAST(trending_date AS VARCHAR), entity, total, position FROM (
      SELECT {country} AS country, {day} AS trending_date, entity, total, {pos} AS position
      FROM (SELECT {', '.join(keys + [ent + ' AS entity'])}, {MEASURE_SQL[measure]} AS total
            FROM {src} GROUP BY {group}))
    WHERE {'TRUE' if k is None else f'position <= {k}'}"""


GRID = [
    ("channel_title", "rows", "country", 2, "number"),
    ("video_id", "views", "none", None, "rank"),
    ("category_id", "score", "both", 3, "rank"),
    ("tag", "score", "trending_date", 1, "number"),
    ("tag", "views", "none", 4, "rank"),
    ("video_id", "score", "country", None, "number"),
]


@pytest.mark.parametrize("entity,measure,scope,k,method", GRID)
def test_leaderboard_grid(spark, entity, measure, scope, k, method):
    path = data_dir("sf0.001")
    got = spark_rows(leaderboard(read_trending_rows(spark, path), entity, measure, scope, k, method))
    assert got == duck_rows(duck(path), leaderboard_sql(entity, measure, scope, k, method))
