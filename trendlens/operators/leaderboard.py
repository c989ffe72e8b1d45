"""The general leaderboard: any entity, any measure, any scope, top k or all.

A leaderboard groups trending rows by a scope (nothing, country, trending
day, or both) and an entity (channel, video, category or keyword), totals a
measure per group, and either numbers the entities (ties broken by the
entity) or ranks them (ties share a rank), keeping positions up to k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.ranking import positions, top_k
from trendlens.operators.totals import explode_keywords, measure_expr, with_score

ENTITIES = ("channel_title", "video_id", "category_id", "tag")
MEASURES = ("rows", "views", "likes", "dislikes", "comment_count", "score")
SCOPES = {
    "none": (),
    "country": ("country",),
    "trending_date": ("trending_date",),
    "both": ("country", "trending_date"),
}

# Entities whose number of distinct values does not grow with the data.
SMALL_ENTITIES = ("category_id",)


def prepare_rows(videos: DataFrame, entity: str, measure: str, per: Sequence[str]) -> DataFrame:
    """Project the rows a leaderboard needs: scope, entity and the measure's inputs."""
    inputs = {
        "rows": [],
        "views": ["views"],
        "likes": ["likes"],
        "dislikes": ["dislikes"],
        "comment_count": ["comment_count"],
        "score": ["likes", "dislikes", "comment_count", "comments_disabled"],
    }[measure]
    src = "tags" if entity == "tag" else entity
    rows = videos.select(*dict.fromkeys([*per, src, *inputs]))
    if measure == "score":
        rows = with_score(rows).drop("likes", "dislikes", "comment_count", "comments_disabled")
    if entity == "tag":
        rows = explode_keywords(rows)
    return rows


def order_strategy(entity: str) -> str:
    """Plain windows for entity sets of a fixed size, the distributed ordering for all others."""
    return "window" if entity in SMALL_ENTITIES else "range"


def select_positions(
    totals: DataFrame,
    total: str,
    entity: str,
    per: Sequence[str],
    k: int | None,
    method: str,
    name: str,
    strategy: str | None = None,
) -> DataFrame:
    """Number or rank ``entity`` by ``total`` within ``per``, keeping positions <= k."""
    per = list(per)
    if method == "number":
        if k is not None:
            return top_k(totals, total, k, tie=[entity], per=per, number=name)
        return positions(totals, total, [entity], per, "number", name, strategy or order_strategy(entity))
    if method != "rank":
        raise ValueError(f"unknown method {method!r}")
    if k is None:
        return positions(totals, total, [entity], per, "rank", name, strategy or order_strategy(entity))
    if per:
        # rank() <= k is planned as a WindowGroupLimit on both sides of the shuffle.
        w = Window.partitionBy(*per).orderBy(F.col(total).desc_nulls_last())
        return totals.withColumn(name, F.rank().over(w).cast("long")).where(F.col(name) <= k)
    # Global rank <= k: a row qualifies exactly when its total is at least the
    # k-th total, so cut with a top-k first and rank only what is left.
    # The cut is one scalar read from at most k rows.
    cut = top_k(totals, total, k, tie=[entity]).agg(
        F.min(total).alias("kth"), F.max(F.col(total).isNull().cast("int")).alias("has_null")
    ).first()
    if cut is None:
        return totals.withColumn(name, F.lit(None).cast("long")).limit(0)
    keep = totals if cut["has_null"] == 1 else totals.where(F.col(total) >= F.lit(cut["kth"]))
    return positions(keep, total, [entity], [], "rank", name, strategy or order_strategy(entity))


def leaderboard(
    videos: DataFrame,
    entity: str,
    measure: str,
    scope: str = "none",
    k: int | None = None,
    method: str = "number",
) -> DataFrame:
    """A general leaderboard over trending rows with ``country`` attached.

    Output: ``country`` and ``trending_date`` (NULL when not in scope), the
    entity as text (category codes in decimal), ``total`` and ``position``.
    """
    if entity not in ENTITIES:
        raise ValueError(f"entity must be one of {ENTITIES}")
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {tuple(SCOPES)}")
    if k is not None and k < 1:
        raise ValueError("k must be positive or None for all")
    per = list(SCOPES[scope])
    rows = prepare_rows(videos, entity, measure, per)
    agg = rows.groupBy(*per, entity).agg(measure_expr(measure).alias("total"))
    ranked = select_positions(agg, "total", entity, per, k, method, "position")
    return ranked.select(
        (F.col("country") if "country" in per else F.lit(None)).cast("string").alias("country"),
        (F.col("trending_date") if "trending_date" in per else F.lit(None)).cast("string").alias("trending_date"),
        F.col(entity).cast("string").alias("entity"),
        F.col("total").cast("long").alias("total"),
        F.col("position").cast("long").alias("position"),
    )
