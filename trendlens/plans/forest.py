"""Minimum spanning forest of a graph that is too large for one machine (Borůvka's algorithm)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import drop_table, materialize, table_location


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parents`` (label, parent) up to the roots, which are their own parents, halving the paths each time."""
    while True:
        upper = parents.select(F.col("label").alias("parent"), F.col("parent").alias("grandparent"))
        jumped = materialize(parents.join(upper, "parent").select("label", F.col("grandparent").alias("parent"), (F.col("parent") != F.col("grandparent")).alias("moved")), "forest-roots")
        drop_table(parents.sparkSession, table_location(parents))
        parents = jumped.select("label", "parent")
        if not jumped.where("moved").limit(1).count():
            return parents


def spanning_forest(edges: DataFrame, weight: list[str]) -> tuple[DataFrame, DataFrame]:
    """The edges that join what lighter ones have not joined yet, and every node's tree.

    ``edges`` has the nodes ``a`` and ``b`` and the columns of ``weight``, by
    which no two edges may be equal. In each round every tree takes its lightest
    edge to another tree; minima are combined before they are shuffled, and the
    number of trees falls by half at least. Returns the kept edges with all their
    columns, and node and tree, the least node of its tree.
    """
    spark, columns = edges.sparkSession, edges.columns
    edges = materialize(edges.select("*", F.col("a").alias("tree_a"), F.col("b").alias("tree_b")), "forest-edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    trees = materialize(nodes.select("node", F.col("node").alias("tree")), "forest-trees")
    kept = edges.select(*columns).where(F.lit(False))
    while edges.limit(1).count():
        both = F.array(F.struct(F.col("tree_a").alias("label"), F.col("tree_b").alias("other")), F.struct(F.col("tree_b").alias("label"), F.col("tree_a").alias("other")))
        sides = edges.select(*columns, F.explode(both).alias("side")).select(*columns, "side.*")
        payload = F.struct(*weight, "other", *[c for c in columns if c not in weight])
        lightest = materialize(sides.groupBy("label").agg(F.min(payload).alias("edge")), "forest-lightest")
        kept = kept.union(lightest.select(*[F.col(f"edge.{c}").alias(c) for c in columns])).distinct()
        # Two trees that take the same edge are each other's parents; the lesser one becomes the root.
        back = lightest.select(F.col("label").alias("other"), F.col("edge.other").alias("back"))
        parents = lightest.select("label", F.col("edge.other").alias("other")).join(back, "other")
        mutual = (F.col("back") == F.col("label")) & (F.col("label") < F.col("other"))
        roots = _roots(materialize(parents.select("label", F.when(mutual, F.col("label")).otherwise(F.col("other")).alias("parent")), "forest-parents"))
        moved = lambda df, column: df.join(roots.select(F.col("label").alias(column), "parent"), column, "left").withColumn(column, F.coalesce("parent", column)).drop("parent")
        old = edges, trees
        edges = materialize(moved(moved(edges, "tree_a"), "tree_b").where("tree_a != tree_b").select(*columns, "tree_a", "tree_b"), "forest-edges")
        trees = materialize(moved(trees, "tree"), "forest-trees")
        for table in (*old, roots):
            drop_table(spark, table_location(table))
    least = trees.groupBy("tree").agg(F.min("node").alias("least"))
    return kept, trees.join(least, "tree").select("node", F.col("least").alias("tree"))
