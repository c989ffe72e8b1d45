"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import drop_table, materialize, table_location


def _star_round(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one, then the smaller ones too.

    ``edges`` go from the larger node a to the smaller b. Minima are combined
    before they are shuffled, and no node's neighbours are gathered.
    Joins merge, as a broadcast would take a table of all nodes through the driver.
    """
    both = edges.union(edges.select("b", "a"))
    nearest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("low"))
    large = both.join(nearest.hint("merge"), both["a"] == nearest["node"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    linked = F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
    return large.join(lowest.hint("merge"), large["a"] == lowest["node"]).select(linked.alias("e")).select("e.*").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): node and root, the smallest node it can reach.

    Roots themselves and nodes without links have no row. Rounds go on until
    nothing changes.
    """
    state = lambda edges: edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before, now = None, state(edges)
    while now != before and now[0]:
        old, edges = edges, materialize(_star_round(edges), "links")
        drop_table(links.sparkSession, table_location(old))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
