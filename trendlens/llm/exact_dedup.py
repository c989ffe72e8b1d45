"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. Equal blocks get
equal integer names and different blocks different ones; then adjacent pairs
of names are named in the same way, level by level, until one integer stands
for the whole text. Two texts of the same number of blocks are equal exactly
when their last names are equal.

A name is the block's hash bucket followed by the block's rank in sorted order
among the distinct blocks of that bucket. The rank is 0 for all blocks of a
bucket that holds one distinct block, so only the blocks of shared buckets are
ever ranked and joined back. Which buckets are shared is found by grouping the
blocks themselves, not their digests, hence names never collide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.batches import ascii_lower
from trendlens.session import materialize

BLOCK_BYTES = 4096
BUCKET_BITS = 52


def _blocks(text: Column, block_bytes: int) -> Column:
    """The text's bytes in blocks; the empty text is one empty block."""
    cut = lambda b: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length(b) / block_bytes), F.lit(1)).cast("int") - 1),
        lambda i: F.substring(b, i * block_bytes + 1, F.lit(block_bytes)),
    )
    return F.transform(F.array(text.cast("binary")), cut)[0]


def _pairs(names: Column) -> Column:
    """Adjacent names in pairs; an odd last name is paired with -1, which is no name."""
    last = F.ceil(F.size(names) / 2).cast("int") - 1
    return F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.get(names, 2 * i).alias("a"), F.coalesce(F.get(names, 2 * i + 1), F.lit(-1)).alias("b")),
    )


def _bucket(item: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(item), 64 - bits)


def _name(rows: DataFrame, items: Column, bits: int) -> DataFrame:
    """``rows`` (doc_id, text_sha256, n_blocks, ...) with ``names`` for the items of an array column."""
    named = rows.select(
        "doc_id", "text_sha256", "n_blocks",
        F.transform(items, lambda x: F.shiftleft(_bucket(x, bits), 63 - bits)).alias("names"),
    )
    item = F.col("item")
    distinct = rows.select(F.explode(items).alias("item")).select(_bucket(item, bits).alias("bucket"), "item").distinct()
    shared = materialize(distinct.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    if shared.isEmpty():
        return named
    ranks = distinct.join(shared, "bucket").select(
        "bucket", "item", (F.row_number().over(Window.partitionBy("bucket").orderBy("item")) - 1).cast("long").alias("rank")
    ).where("rank > 0")
    places = (
        rows.dropDuplicates(["doc_id", "text_sha256"])
        .select(F.struct("doc_id", "text_sha256").alias("doc"), F.posexplode(items).alias("pos", "item"))
        .withColumn("bucket", _bucket(item, bits))
        .join(ranks, ["bucket", "item"])
        .groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("pos", "rank"))).alias("ranks"))
    )
    doc = F.struct(named["doc_id"], named["text_sha256"])
    renamed = named.join(places, doc.eqNullSafe(places["doc"]), "left").select(
        "doc_id", "text_sha256", "n_blocks",
        F.when(F.col("ranks").isNull(), F.col("names")).otherwise(
            F.transform("names", lambda n, i: n + F.coalesce(F.element_at("ranks", i), F.lit(0)))
        ).alias("names"),
    )
    return materialize(renamed, "block-names")


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """One collision-free identity, (n_blocks, name), for every text of ``docs`` (doc_id, text).

    Texts are compared after lower-casing A to Z; null counts as the empty
    text. Returns doc_id, text_sha256, n_blocks and name, one row per input
    row. ``bucket_bits`` only decides how often blocks have to be ranked.
    """
    texts = docs.select("doc_id", ascii_lower(F.col("text")).alias("text"))
    rows = texts.select(
        "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        _blocks(F.col("text"), block_bytes).alias("blocks"),
    ).withColumn("n_blocks", F.size("blocks"))
    named = materialize(_name(rows, F.col("blocks"), bucket_bits), "block-names")
    most = named.agg(F.max("n_blocks")).first()[0] or 1
    whole = named.where("size(names) = 1")
    for _ in range(math.ceil(math.log2(most))):
        named = materialize(_name(named.where("size(names) > 1"), _pairs(F.col("names")), bucket_bits), "block-names")
        whole = whole.unionByName(named.where("size(names) = 1"))
    return whole.select("doc_id", "text_sha256", "n_blocks", F.col("names")[0].alias("name"))


def exact_duplicates(docs: DataFrame, **naming: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the document that stands for its text and whether it is that one.

    Returns doc_id, keep_id, group_size, kept, text_sha256. Of equal texts the
    largest doc_id stays; a null doc_id is smaller than any other. Rows that
    repeat a doc_id and its text share one verdict. No rows give no rows, and
    other columns of ``docs`` are ignored.
    """
    named = materialize(name_texts(docs, **naming), "text-names")
    groups = materialize(
        named.groupBy("n_blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"),
        "text-groups",
    )
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return named.join(groups, ["n_blocks", "name"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )
