"""The 25 trending-video leaderboards and the report families that run them.

Every report has the same shape: trending rows, optionally scored and
expanded to one row per keyword, grouped by a scope and an entity, a
measure totalled, then cut to the top k or fully numbered or ranked. They
are declared once in ``REPORTS`` and built by one function.

Ties: top-k and numbering order by the total descending with NULL last,
then by the entity ascending (code-point order) with NULL last. Full ranks
use no tie-break, so equal totals share a rank and the next one skips.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from concurrent.futures import Executor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.leaderboard import prepare_rows, select_positions
from trendlens.operators.totals import explode_keywords, measure_expr, with_score
from trendlens.session import drop_table, materialize, table_location


@dataclass(frozen=True)
class Report:
    """One leaderboard: what to total, over which scope, and what to keep."""

    name: str
    entity: str
    measure: str
    total: str
    per: tuple[str, ...]
    pick: str  # "top", "number" or "rank"
    k: int | None
    columns: tuple[str, ...]
    position: str | None = None
    sort_by: tuple[str, ...] = ()
    family: str = ""


def _r(name, entity, measure, total, per, pick, k, columns, position=None, sort_by=(), family=""):
    return Report(name, entity, measure, total, tuple(per), pick, k, tuple(columns), position, tuple(sort_by), family)


C, D = ("country",), ("trending_date", "country")

REPORTS: tuple[Report, ...] = (
    # Busiest channels, most viewed tag, likes rankings.
    _r("top_channel_global", "channel_title", "rows", "count", (), "top", 1, ["channel_title"], family="channel_tag_like_kpis"),
    _r("top_channel_by_country", "channel_title", "rows", "country_wise_count", C, "top", 1,
       ["country", "channel_title", "country_wise_count"], family="channel_tag_like_kpis"),
    _r("top_tag_by_views", "tag", "views", "total_views", (), "top", 1, ["tag", "total_views"], family="channel_tag_like_kpis"),
    _r("video_likes_rank_by_country", "video_id", "likes", "total_likes", C, "rank", None,
       ["country", "video_id", "total_likes", "rnk"], "rnk", family="channel_tag_like_kpis"),
    _r("category_likes_rank_by_country", "category_id", "likes", "total_likes", C, "rank", None,
       ["country", "category_id", "total_likes", "rnk"], "rnk", family="channel_tag_like_kpis"),
    _r("video_likes_rank_global", "video_id", "likes", "total_likes", (), "rank", None,
       ["video_id", "total_likes", "rnk"], "rnk", family="channel_tag_like_kpis"),
    _r("category_likes_rank_global", "category_id", "likes", "total_likes", (), "rank", None,
       ["category_id", "total_likes", "rnk"], "rnk", family="channel_tag_like_kpis"),
    # Engagement score.
    _r("top_channel_by_score", "channel_title", "score", "total_score", (), "top", 1, ["channel_title"], family="engagement_kpis"),
    _r("top_video_by_score", "video_id", "score", "total_score", (), "top", 1, ["video_id"], family="engagement_kpis"),
    _r("top_category_likes_by_country", "category_id", "likes", "total_likes", C, "top", 1,
       ["country", "category_id", "total_likes"], family="engagement_kpis"),
    _r("top_category_likes_global", "category_id", "likes", "total_likes", (), "top", 1,
       ["category_id", "total_likes"], family="engagement_kpis"),
    _r("top_keyword_score_by_country", "tag", "score", "total_score", C, "top", 1,
       ["country", "tag", "total_score", "row_num"], "row_num", family="engagement_kpis"),
    _r("keyword_score_ranking_global", "tag", "score", "total_score", (), "number", None,
       ["tag", "total_score", "row_num"], "row_num", family="engagement_kpis"),
    _r("top5_keywords_score_by_country", "tag", "score", "total_score", C, "top", 5,
       ["country", "tag", "total_score"], family="engagement_kpis"),
    _r("top5_keywords_score_global", "tag", "score", "total_score", (), "top", 5, ["tag", "total_score"], family="engagement_kpis"),
    _r("top5_keywords_likes_by_country", "tag", "likes", "total_likes", C, "top", 5,
       ["country", "tag", "total_likes"], family="engagement_kpis"),
    _r("top5_keywords_likes_global", "tag", "likes", "total_likes", (), "top", 5, ["tag", "total_likes"], family="engagement_kpis"),
    _r("top5_keywords_dislikes_by_country", "tag", "dislikes", "total_dislikes", C, "top", 5,
       ["country", "tag", "total_dislikes"], family="engagement_kpis"),
    _r("top5_keywords_dislikes_global", "tag", "dislikes", "total_dislikes", (), "top", 5,
       ["tag", "total_dislikes"], family="engagement_kpis"),
    # Keyword reach.
    _r("top_keyword_views_by_country", "tag", "views", "total_views", C, "top", 1,
       ["country", "tag", "total_views"], family="keyword_reach_kpis"),
    _r("top_keyword_views_global", "tag", "views", "total_views", (), "top", 1, ["tag", "total_views"], family="keyword_reach_kpis"),
    _r("top_keyword_trending_by_country", "tag", "rows", "total_trending", C, "top", 1,
       ["country", "tag", "total_trending"], family="keyword_reach_kpis"),
    _r("top_keyword_trending_global", "tag", "rows", "total_trending", (), "top", 1,
       ["tag", "total_trending"], family="keyword_reach_kpis"),
    # Daily keywords, listed by day.
    _r("daily_top_keyword_by_country", "tag", "likes", "total_likes", D, "top", 1,
       ["trending_date", "country", "tag", "total_likes"], sort_by=("trending_date", "country"), family="daily_keyword_kpis"),
    _r("daily_top_keyword_global", "tag", "likes", "total_likes", ("trending_date",), "top", 1,
       ["trending_date", "tag", "total_likes"], sort_by=("trending_date",), family="daily_keyword_kpis"),
)

REPORTS_BY_NAME: Mapping[str, Report] = {r.name: r for r in REPORTS}

FAMILIES: Mapping[str, tuple[str, ...]] = {
    fam: tuple(r.name for r in REPORTS if r.family == fam)
    for fam in ("channel_tag_like_kpis", "engagement_kpis", "keyword_reach_kpis", "daily_keyword_kpis")
}


def finish(report: Report, totals: DataFrame) -> DataFrame:
    """Cut or rank a table of ``(per..., entity, total)`` and project the report's columns."""
    if report.pick == "top":
        ranked = select_positions(totals, report.total, report.entity, report.per, report.k, "number",
                                  report.position or "_pos")
    else:
        ranked = select_positions(totals, report.total, report.entity, report.per, None, report.pick,
                                  report.position)
    out = ranked.select(*[F.col(c) for c in report.columns])
    if report.sort_by:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in report.sort_by])
    return out


def build(videos: DataFrame, report: Report | str) -> DataFrame:
    """Run one report on its own over trending rows that carry ``country``."""
    if isinstance(report, str):
        report = REPORTS_BY_NAME[report]
    rows = prepare_rows(videos, report.entity, report.measure, report.per)
    totals = rows.groupBy(*report.per, report.entity).agg(measure_expr(report.measure).alias(report.total))
    return finish(report, totals)


ROW_INPUTS = ("country", "trending_date", "channel_title", "video_id", "category_id", "tags", "views", "likes", "dislikes",
              "comment_count", "comments_disabled")
BASE_MEASURES = ("rows", "views", "likes", "dislikes", "score")


class SharedTotals:
    """Base aggregates computed once and shared by many reports.

    The rows are read and scored once, into a narrow table. Each base is a
    total per entity and country, or per entity, day and country; where
    reports need both, the former is summed from the latter. Entities that
    several reports total worldwide have a base for that too. Channels, videos
    and categories are totalled in one pass over the rows.

    A base has only the measures that the entity's reports rank by, as each
    one adds to every group that a task holds. A report over a coarser scope
    sums its base. Sums of sums equal the sums over rows, and a sum of all-NULL
    partial totals stays NULL.
    """

    def __init__(self, videos: DataFrame, reports: Iterable[Report] = REPORTS):
        reports = list(reports)
        self.rows = materialize(with_score(videos.select(*ROW_INPUTS)), "scored-rows")
        self.measures = {r.entity: [m for m in BASE_MEASURES if any((x.entity, x.measure) == (r.entity, m) for x in reports)] for r in reports}
        worldwide = Counter(r.entity for r in reports if not r.per)
        keys = {self.base_key(r) for r in reports} | {((), entity) for entity, n in worldwide.items() if n > 1}
        self.cached: dict[tuple[tuple[str, ...], str], DataFrame] = {}
        self.bases: dict[tuple[tuple[str, ...], str], DataFrame] = {}
        for fine, entity in sorted(keys, key=lambda key: (-len(key[0]), key)):
            self.bases[fine, entity] = self._define(fine, entity)

    def base_key(self, report: Report) -> tuple[tuple[str, ...], str]:
        """Which base aggregate a report is computed from, if there is none of its own scope."""
        return (D if "trending_date" in report.per else C), report.entity

    def _cache(self, fine: tuple[str, ...], name: str, df: DataFrame) -> DataFrame:
        self.cached[fine, name] = df.persist(StorageLevel.MEMORY_AND_DISK)
        return df

    def _define(self, fine: tuple[str, ...], entity: str) -> DataFrame:
        measures = self.measures[entity]
        finer = [base for (_, other), base in self.bases.items() if other == entity]
        if finer:
            sums = finer[-1].groupBy(*fine, entity).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
            return self._cache(fine, entity, sums)
        if entity != "tag" and fine == C:
            return self._country_totals().where(F.col("_entity") == entity).select(*fine, entity, *measures)
        rows = self.rows.select(*fine, "tags" if entity == "tag" else entity, *[m for m in measures if m != "rows"])
        if entity == "tag":
            rows = explode_keywords(rows)
        return self._cache(fine, entity, rows.groupBy(*fine, entity).agg(*[measure_expr(m).alias(m) for m in measures]))

    def _country_totals(self) -> DataFrame:
        """Totals per country of all channels, videos and categories in use; ``_entity`` names the column that a row is about."""
        if (C, "") not in self.cached:
            entities = [e for e in self.measures if e != "tag"]
            measures = [m for m in BASE_MEASURES if any(m in self.measures[e] for e in entities)]
            about = F.coalesce(*[F.when(F.grouping(e) == 0, F.lit(e)) for e in entities])
            sets = self.rows.groupingSets([[*C, e] for e in entities], *C, *entities)
            self._cache(C, "", sets.agg(about.alias("_entity"), *[measure_expr(m).alias(m) for m in measures]))
        return self.cached[C, ""]

    def totals(self, report: Report) -> DataFrame:
        per, entity, m = tuple(report.per), report.entity, report.measure
        if (per, entity) in self.bases:
            return self.bases[per, entity].select(*per, entity, F.col(m).alias(report.total))
        base = self.bases[self.base_key(report)]
        return base.groupBy(*per, entity).agg(F.sum(m).cast("long").alias(report.total))

    def compute(self, pool: Executor) -> None:
        """Fill the cache, the finest totals before those that are summed from them."""
        for size in sorted({len(fine) for fine, _ in self.cached}, reverse=True):
            list(pool.map(DataFrame.count, [df for (fine, _), df in self.cached.items() if len(fine) == size]))

    def release(self) -> None:
        for df in self.cached.values():
            df.unpersist()
        drop_table(self.rows.sparkSession, table_location(self.rows))
