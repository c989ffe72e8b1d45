"""Mixing document sources to target weights, without replacement beyond what a source has to repeat.

Each source gets a target in words: its weight's share of the total, at most
``max_epochs`` times what it holds, the excess shared out again by weight. A
source's documents are put in a fixed random order, laid end to end as often as
the target asks for, and this tape is cut into as many blocks as the source's
quota. A splitting tree deals the block quotas to the output shards: each node
draws without replacement which of its blocks go left (a multivariate
hypergeometric draw), so every shard gets whole blocks, every block goes to one
shard, and the quotas add up exactly. Documents are then shuffled within shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Targets in words for ``sizes`` (source, source_size), one row per source, null sources included.

    Weights go to the sources in code-point order, null last, and repeat. The
    result has as many rows as there are sources, which is what its windows sort.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    capped = weighed.withColumn("cap", F.col("source_size") * float(max_epochs))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, every = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = capped.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    open_level = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return levels.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", open_level * F.col("weight"))).alias("target"),
    )


def _shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal ``quotas`` (source, blocks) to the shards: source and ``ends``, the running quota up to each shard.

    All rows here are blocks; their number is set by parameters, not by the documents.
    """
    nodes = quotas.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "source", "blocks")
    for _ in range((shards - 1).bit_length()):
        units = nodes.select("low", "high", "source", F.explode(F.sequence(F.lit(1), F.col("blocks"))).alias("unit"))
        node = Window.partitionBy("low", "high")
        drawn = F.row_number().over(node.orderBy(F.xxhash64("low", "high", "source", "unit", F.lit(seed)), "source", "unit"))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        left = F.round(F.count("*").over(node) * (middle - F.col("low")) / (F.col("high") - F.col("low")))
        split = units.select("source", "low", "high", middle.alias("middle"), (drawn <= left).alias("left"))
        leaf = F.col("high") - F.col("low") == 1
        nodes = split.groupBy(
            F.when(leaf | F.col("left"), F.col("low")).otherwise(F.col("middle")).alias("low"),
            F.when(leaf | ~F.col("left"), F.col("high")).otherwise(F.col("middle")).alias("high"), "source",
        ).agg(F.count("*").alias("blocks"))
    dealt = F.map_from_entries(F.collect_list(F.struct("low", "blocks")))
    ends = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate(F.sequence(F.lit(0), s), F.lit(0).cast("long"), lambda n, i: n + F.coalesce(F.element_at("dealt", i), F.lit(0))),
    )
    return nodes.groupBy("source").agg(dealt.alias("dealt")).select("source", ends.alias("ends"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = 3, shards: int = 16,
    blocks_per_shard: int = 16, lanes: int = 64, seed: int = 7, order: str = "doc_id",
) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text, source) how often and where it enters the mix.

    Returns doc_id, size (words), source_size, target and ``places``: an array
    with one struct (shard, position) for each time the document is taken, at
    most ``max_epochs``. Reading a shard by position gives its shuffled
    documents. A null text has no words; documents without words are never
    taken; a null source is a source of its own. The same rows give the same
    mix. ``lanes`` is the number of parts in which a source is put in order;
    the hash of column ``order`` decides a row's place there.
    """
    key = F.xxhash64(F.col(order), F.lit(seed))
    sized = materialize(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        key.alias("key"), F.pmod(key, F.lit(lanes)).alias("lane"),
    ), "sized-documents")
    per_lane = materialize(sized.groupBy("source", "lane").agg(F.sum("size").alias("lane_size")), "lane-sizes")
    targets = source_targets(per_lane.groupBy("source").agg(F.sum("lane_size").alias("source_size")), weights, max_epochs)
    total = F.sum("target").over(Window.partitionBy())
    quota = F.greatest(F.lit(1), F.round(F.col("target") * shards * blocks_per_shard / total)).cast("int")
    quotas = materialize(targets.withColumn("blocks", F.when(F.col("target") > 0, quota).otherwise(0)), "source-quotas")
    plan = quotas.join(_shard_quotas(quotas.where("blocks > 0"), shards, seed).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    lane_order = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_lane.select(F.col("source").alias("s"), F.col("lane").alias("l"), F.coalesce(F.sum("lane_size").over(lane_order), F.lit(0)).alias("lane_start"))
    lanes_plan = materialize(starts.join(plan, F.col("s").eqNullSafe(F.col("source"))).drop("source"), "lane-plan")

    in_lane = Window.partitionBy("source", "lane").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(in_lane), F.lit(0))).join(
        lanes_plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("lane") == F.col("l"))
    )
    middle = F.col("lane_start") + F.col("before") + F.col("size") / 2
    epochs = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda e: e * F.col("source_size") + middle),
        lambda at: (at < F.col("target")) & (F.col("size") > 0),
    )

    def place(at: Column, epoch: Column) -> Column:
        block = F.floor(at * F.col("blocks") / F.col("target"))
        shard = F.size(F.filter("ends", lambda end: end <= block))
        return F.struct(shard.alias("shard"), F.xxhash64("key", epoch, shard).alias("position"))

    return placed.select("doc_id", "size", "source_size", "target", F.transform(epochs, place).alias("places"))
