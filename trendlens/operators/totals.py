"""Scoring, keyword expansion and grouped totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.columns import engagement_components, engagement_score, keyword_list


def with_score(df: DataFrame, components: bool = False, **weights: int) -> DataFrame:
    """Attach the engagement ``score`` (and optionally its four components)."""
    if components:
        comps = engagement_components(**weights)
        out = df.withColumns(comps)
        return out.withColumn(
            "score",
            (
                F.col("likes_score")
                + F.col("dislikes_score")
                + F.col("comments_score")
                + F.col("comments_disabled_score")
            ).cast("long"),
        )
    return df.withColumn("score", engagement_score(**weights))


def explode_keywords(df: DataFrame, tags: str = "tags", out: str = "tag") -> DataFrame:
    """One row per keyword occurrence, carrying the parent row's other columns.

    A row with NULL tags gives no rows; a keyword repeated within a row gives
    one row per occurrence, each with the row's full measures.
    """
    cols = [c for c in df.columns if c != tags]
    return df.select(*cols, F.explode(keyword_list(F.col(tags))).alias(out))


def measure_expr(measure: str) -> Column:
    """Aggregate for a measure: ``rows`` counts rows (never NULL); anything else
    is a sum that skips NULL and is NULL when every value is."""
    if measure == "rows":
        return F.count(F.lit(1))
    return F.sum(F.col(measure)).cast("long")


def totals(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Group by ``keys`` and compute ``{output: measure}`` in one aggregate.

    Spark plans a partial (map-side) aggregate before the shuffle, so a hot
    key is combined on every input partition before it is moved.
    """
    return df.groupBy(*keys).agg(*[measure_expr(m).alias(out) for out, m in measures.items()])


KEYWORD_MEASURES = {
    "total_views": "views",
    "total_trending": "rows",
    "total_score": "score",
    "total_likes": "likes",
    "total_dislikes": "dislikes",
}


def keyword_totals(rows: DataFrame, keys: Sequence[str] = ("country", "tag")) -> DataFrame:
    """The five keyword measures per ``keys`` from scored, unexploded rows."""
    needed = {"tags", "views", "likes", "dislikes", "score", *[k for k in keys if k != "tag"]}
    kw = explode_keywords(rows.select(*[c for c in rows.columns if c in needed]))
    return totals(kw, list(keys), KEYWORD_MEASURES)


def with_group_count(df: DataFrame, per: Sequence[str], name: str = "count") -> DataFrame:
    """Attach to every row the number of rows in its ``per`` group (a window count).

    Where only one row per group is wanted, a grouped count gives the same
    numbers while shuffling partial counts instead of every input row.
    """
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*per)))
