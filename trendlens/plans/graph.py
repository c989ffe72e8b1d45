"""Keyword co-occurrence graph: connected components and weighted PageRank.

Two keywords are linked when they occur in the same row's tags. A row with
s distinct keywords links s(s-1)/2 pairs, and a few rows carry hundreds of
keywords, so neither job materialises the pairs:

* Components only need connectivity, and linking every keyword of a row to
  the row's smallest keyword (a star) connects exactly what the full
  clique connects, with s - 1 edges.
* PageRank's incoming mass for keyword a sums r(b) w(b, a) / W(b) over
  co-occurring b. Since w(b, a) counts the rows holding both, that sum is,
  over the rows holding a, the row's total of r(b) / W(b) minus a's own
  term. Each iteration is two aggregations over keyword occurrences.

Identical keyword sets are grouped first and carry their multiplicity, so
repeated rows cost nothing extra. Iterations write their state as Parquet
under the checkpoint folder, so plans stay flat and a lost executor only
re-reads files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.columns import keyword_list
from trendlens.session import drop_table, materialize, table_location


def keyword_sets(videos: DataFrame) -> DataFrame:
    """Distinct keyword sets of the rows, with how many rows carry each: ``set_id, keywords, copies``."""
    sets = videos.where(F.col("tags").isNotNull()).select(
        F.array_sort(F.array_distinct(keyword_list("tags"))).alias("keywords"))
    grouped = sets.groupBy("keywords").agg(F.count(F.lit(1)).alias("copies"))
    # Ids are fixed once the table is written, so every later join sees the same ones.
    return materialize(grouped.withColumn("set_id", F.monotonically_increasing_id()))


def star_edges(sets: DataFrame) -> DataFrame:
    """Each keyword linked to the smallest keyword of its set, in both directions, deduplicated."""
    hub = sets.select(F.col("keywords")[0].alias("hub"), F.explode("keywords").alias("tag"))
    one_way = hub.where(F.col("tag") != F.col("hub")).select(F.col("tag").alias("src"), F.col("hub").alias("dst"))
    other_way = one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return one_way.unionByName(other_way).distinct()


def keyword_components(videos: DataFrame) -> DataFrame:
    """Every keyword with ``component``: the least keyword (code-point order) of its component.

    Labels start as the keywords themselves; each round takes the least
    label among a keyword and its neighbours, then jumps one pointer
    (label of the label), which halves long chains. It stops when no label
    changes, at which point every component carries its least keyword.
    """
    sets = keyword_sets(videos)
    nodes = sets.select(F.explode("keywords").alias("tag")).distinct()
    edges = materialize(star_edges(sets))
    labels = materialize(nodes.select("tag", F.col("tag").alias("label")))
    while True:
        from_neighbours = edges.join(labels.withColumnRenamed("tag", "dst"), "dst").groupBy(
            F.col("src").alias("tag")).agg(F.min("label").alias("n_label"))
        step = materialize(labels.join(from_neighbours, "tag", "left").select(
            "tag", F.least("label", F.coalesce("n_label", "label")).alias("label")), "components-step")
        # In the end nearly all keywords share a label, so each label is looked up once.
        # Written, the few that are left have a known size and can be broadcast.
        used = step.select(F.col("label").alias("tag")).distinct()
        hops = materialize(step.join(used, "tag").select(F.col("tag").alias("label"), F.col("label").alias("next")), "components-hops")
        jumped = materialize(step.join(hops, "label").select("tag", F.col("next").alias("label")), "components")
        for table in (step, hops):
            drop_table(videos.sparkSession, table_location(table))
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "tag").where(
            F.col("label") != F.col("old")).limit(1).count()
        drop_table(videos.sparkSession, table_location(labels))
        labels = jumped
        if changed == 0:
            break
    return labels.select("tag", F.col("label").alias("component"))


def keyword_pagerank(videos: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                     steps_per_round: int = 10) -> DataFrame:
    """PageRank of every keyword on the weighted co-occurrence graph; scores sum to 1.

    ``w(a, b)`` is the number of rows whose distinct keywords hold both and
    ``W(b)`` is b's total weight. A keyword with no weight only ever occurs
    alone, receives nothing and spreads its score over all keywords; at the
    fixed point each such keyword holds c = (1 - d) / (N - d N0) and every
    keyword receives c plus d times its inflow, so the dangling mass is a
    constant and needs no global sum per step.

    One step joins the scores onto keyword occurrences, totals each keyword
    set with a window over the set, and sums per keyword; the previous
    scores are referenced once, so ``steps_per_round`` steps are chained in
    one plan before the scores are written out and the L1 change between
    the last two steps is checked against ``tolerance``.

    Links have the same weight both ways, so the step's eigenvalues are real
    and at most ``damping`` in size. Chebyshev's weights therefore apply: each
    step goes beyond the plain one, away from the scores before the last. The
    error shrinks to 0.56 of itself in a step instead of 0.85, so that less
    than a third of the steps, each a shuffle of all occurrences, are needed.
    """
    spark = videos.sparkSession
    sets = keyword_sets(videos)
    occ0 = sets.select("set_id", "copies", (F.size("keywords") - 1).alias("others"),
                       F.explode("keywords").alias("tag"))
    tags = occ0.groupBy("tag").agg(F.sum(F.col("copies") * F.col("others")).cast("double").alias("W"))
    tags = materialize(tags.withColumn("tag_id", F.monotonically_increasing_id()), "keyword-ids")
    occ = materialize(occ0.join(tags, "tag").select("set_id", "copies", "tag_id", "W"), "keyword-occurrences")
    counts = tags.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("W") == 0, 1)).alias("n0")).first()
    n, n0 = counts["n"], counts["n0"]
    if n == 0:
        return tags.select("tag", F.lit(None).cast("double").alias("rank_score"))
    c = (1.0 - damping) / (n - damping * n0)
    start = (1.0 - n0 * c) / (n - n0) if n > n0 else 0.0
    first = F.when(F.col("W") == 0, F.lit(c)).otherwise(F.lit(start))
    ranks = tags.select("tag_id", first.alias("r"), first.alias("old"))
    by_set = Window.partitionBy("set_id")
    done, ahead = 0, 1.0
    while True:
        cur = ranks
        for _ in range(steps_per_round):
            o = occ.join(cur, "tag_id").withColumn(
                "q", F.when(F.col("W") > 0, F.col("r") / F.col("W")).otherwise(F.lit(0.0)))
            o = o.withColumn("t", F.sum("q").over(by_set))
            plain = F.lit(c) + F.lit(damping) * F.sum(F.col("copies") * (F.col("t") - F.col("q")))
            cur = o.groupBy("tag_id").agg(
                (F.lit(ahead) * plain + F.lit(1.0 - ahead) * F.max("old")).alias("r"), F.max("r").alias("old"))
            ahead = 1.0 / (1.0 - damping**2 * ahead / (2.0 if ahead == 1.0 else 4.0))
        done += steps_per_round
        new = materialize(cur, "pagerank")
        delta = new.agg(F.sum(F.abs(F.col("r") - F.col("old")))).first()[0]
        if done > steps_per_round:
            drop_table(spark, table_location(ranks))
        ranks = new
        if delta < tolerance:
            break
    return ranks.join(tags, "tag_id").select("tag", F.col("r").alias("rank_score"))
