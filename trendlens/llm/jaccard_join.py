"""Exact Jaccard self-join of documents by their word shingles, in metric space.

The number of shingles in which two sets differ is a metric. Its first pivot is
the empty set: a document's distance from it is its size, and similar documents
have similar sizes. Sizes are cut into windows, and documents near the lower end
of one also go to the one below, as the triangle inequality demands.

Texts are far apart otherwise: almost any two differ in nearly all shingles, so
pivots taken from the documents would not divide a window. Instead the shingles
are dealt to so many parts that two similar documents must agree in several of
them. A region holds the documents that agree in one part, and its pivot is the
smallest of them. Documents that share too few regions are done; each other one
may leave a few of its regions, the least of which lead to any one pivot, and
still shares one with every similar document. What is left joins the documents
into groups, and all links lie within groups.

In a group the pivots are documents. Distances to a pivot give its links. A
document inside the pivot's ball is linked to the pivot already and goes on only
if the triangle inequality allows it a link to some document outside. The rest
is joined recursively with the next pivot. Groups beyond a set size are cut into
blocks with a few common pivots, which link most of the group; only documents
that stay outside are joined with all blocks.

Every table here grows with the documents. Their joins merge sorted rows, so that
none of them is broadcast, which would take it through the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import bounded_slices
from trendlens.llm.components import components
from trendlens.session import materialize

SHINGLE_WORDS = 5
PERCENT = 80
REGION_SHINGLES = 200_000
#: Upper ends of neighbouring windows of sizes, as a multiple.
WINDOW = 1.6
#: Parts in which similar documents agree at least: three and this share of those in which they may differ.
AGREEING = 0.25
COMMON_PIVOTS = 16

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)[_FOLDED]
_BASE = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of the hash base and of its inverse modulo 2 to the 64, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)])) for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return cls.up[:n], cls.down[:n]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit numbers.

    Words are divided by blanks; A to Z count as lower case. A text of fewer
    than ``words`` words is one shingle, and one without words has none.
    """
    raw = [(t or "").encode("utf-8", "replace") + b" " for t in texts]
    data = np.frombuffer(b" " + b"".join(raw), np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    up, down = _Powers.of(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up)])
    hashes = _mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.searchsorted(starts, np.cumsum([1, *map(len, raw)]))
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        joined[: len(hashes) - k] = joined[: len(hashes) - k] * np.uint64(_BASE) + hashes[k:]
    shingles, sets = _mix(joined), []
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a >= words or a == b:
            sets.append(np.unique(shingles[a : max(a, b - words + 1)]))
        else:
            whole = b - a
            for h in hashes[a:b]:
                whole = (int(whole) * _BASE + int(h)) % (1 << 64)
            sets.append(_mix(np.array([whole], np.uint64)))
    return sets


def link_region(sets: list[np.ndarray], percent: int, label: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join exactly the sets which a chain of similar pairs connects.

    Two sets are similar if their intersection is at least ``percent`` of their
    union. Sets of equal ``label`` are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    label = np.arange(len(sets)) if label is None else np.unique(label, return_inverse=True)[1]
    radius, links = 1 - percent / 100, []
    members, marked = np.arange(len(sets)), np.zeros(tokens.max(initial=-1) + 1, bool)
    held, held_starts = tokens, starts
    while len(members) > 1 and (label[members] != label[members[0]]).any():
        pivot = members[0]
        own = tokens[starts[pivot] : starts[pivot] + sizes[pivot]]
        marked[own] = True
        common = np.add.reduceat(marked[held], held_starts, dtype=np.int64)
        marked[own] = False
        union = sizes[pivot] + sizes[members] - common
        near = 100 * common >= percent * union
        distance = 1 - common / union
        for other in members[near & (label[members] != label[pivot])]:
            if label[other] != label[pivot]:
                links.append((int(pivot), int(other)))
                label[label == label[other]] = label[pivot]
        if near.all():
            break
        stays = ~near | (distance >= distance[~near].min() - radius - 1e-9)
        stays[0] = False
        members, lengths = members[stays], sizes[members[stays]]
        held = held[np.repeat(stays, np.diff(np.append(held_starts, len(held))))]
        held_starts = np.cumsum(lengths) - lengths
    return links


def size_windows(largest: int, percent: int) -> np.ndarray:
    """Upper ends of the windows of set sizes; a set's similar ones lie in its own window or the ones beside it."""
    ends = [0, 1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, int(ends[-1] * WINDOW), 100 * ends[-1] // percent))
    return np.array(ends)


def regions_of(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The regions of each set, in its own window and in the one below if a similar set can lie there.

    Returns for each (set, window) the set and the number of regions that it
    shares with any similar set at least, then all regions, and where each
    one's begin and end. Equal sets are not considered: where similar sets must
    be equal, there are no regions.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    ends = size_windows(int(sizes.max(initial=1)), percent)
    window = np.maximum(np.searchsorted(ends, sizes), 1)
    both = 1 + (100 * ends[window - 1] >= percent * sizes)
    owner = np.repeat(np.arange(len(sets)), both)
    below = np.append(False, owner[1:] == owner[:-1])[: len(owner)]
    end = ends[window[owner] - below]
    differing = (100 - percent) * end // percent  # at most, as the smaller set lies in the window
    used = (differing > 0) & (sizes[owner] > 0)
    owner, end, differing = owner[used], end[used], differing[used]
    agreeing = 3 + (AGREEING * differing).astype(np.int64)
    parts = differing + agreeing
    first = np.cumsum(parts) - parts
    lengths = sizes[owner]
    row = np.repeat(np.arange(len(owner)), lengths)
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])[np.arange(len(row)) + np.repeat((np.cumsum(sizes) - sizes)[owner] - np.cumsum(lengths) + lengths, lengths)]
    slot = first[row] + ((shingles >> np.uint64(20)) % parts[row].astype(np.uint64)).astype(np.int64)
    total = int(parts.sum())
    held, sums = np.bincount(slot, minlength=total), np.zeros(total, np.uint64)
    np.add.at(sums, slot, _mix(shingles))
    row = np.repeat(np.arange(len(owner)), parts)
    place = (end[row] << 32) + np.arange(total) - first[row]
    numbers = _mix(sums ^ _mix(place.astype(np.uint64) * np.uint64(_BASE)))
    empty = np.bincount(row[held == 0], minlength=len(owner))
    # Parts that are empty in both sets say nothing; only sets with many of them need these, and one stands for all.
    sparse = np.flatnonzero(empty >= agreeing)
    row = np.concatenate([row[held > 0], sparse])
    numbers = np.concatenate([numbers[held > 0], _mix(end[sparse].astype(np.uint64))])
    order = np.argsort(row, kind="stable")
    return owner, np.maximum(agreeing - empty, 0), numbers[order], np.searchsorted(row[order], np.arange(len(owner) + 1))


def _set_digests(docs: DataFrame, words: int) -> DataFrame:
    """For each document the number of shingles and a digest of their set."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text", 1 << 19):
            sets = shingle_sets(rows.column("text").to_pylist(), words)
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary())], ["doc_id", "n_shingles", "digest"])

    return docs.mapInArrow(cut, "doc_id long, n_shingles long, digest binary")


def _regions(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document its regions in one or two windows. They take more room than the texts, so they are made anew for each use."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text", 1 << 19):
            sets = shingle_sets(rows.column("text").to_pylist(), words)
            owner, shared, numbers, bounds = regions_of(sets, percent)
            regions = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers.view(np.int64)))
            windows = pa.StructArray.from_arrays([pa.array(shared, pa.int32()), regions], ["shared", "regions"])
            places = pa.array(np.searchsorted(owner, np.arange(len(sets) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(places, windows)], ["doc_id", "windows"])

    return docs.where("doc_id is not null").mapInArrow(cut, "doc_id long, windows array<struct<shared: int, regions: array<long>>>")


def _candidates(documents: DataFrame) -> DataFrame:
    """Links (a, b) between documents and the pivots of their regions, which connect all similar ones.

    ``documents`` has doc_id and windows. Of the regions that it shares with any
    similar document, each one may leave less than half. Copies are linked as well.
    """
    places = documents.select("doc_id", F.posexplode("windows").alias("window", "in")).select(
        "doc_id", (F.col("in.shared") * 2 + F.col("window")).alias("rule"), F.explode("in.regions").alias("region")
    )
    pivots = places.groupBy("region").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last").drop("last")
    pivots = materialize(pivots, "region-pivots")
    near = places.join(pivots.hint("merge"), "region").groupBy("doc_id", "rule", "pivot").agg(F.count("*").alias("n"))
    step = F.struct((F.col("pivot") == F.col("doc_id")).alias("own"), "n", "pivot")
    ranked = near.groupBy("doc_id", "rule").agg(F.sum("n").alias("total"), F.array_sort(F.collect_list(step)).alias("steps"))
    enough = ranked.where(F.col("total") >= F.floor(F.col("rule") / 2))
    left = F.aggregate(
        "steps", F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<long>").alias("pivots")),
        lambda kept, s: F.struct(
            (kept.sum + s.n).alias("sum"),
            F.when((kept.sum + s.n) * 2 < F.floor(F.col("rule") / 2), kept.pivots).otherwise(F.array_append(kept.pivots, s.pivot)).alias("pivots"),
        ),
        lambda kept: kept.pivots,
    )
    return enough.select(F.col("doc_id").alias("a"), F.explode(left).alias("b")).where("a > b").distinct()


def _link_texts(docs: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each region of ``placed`` (doc_id, root, label, later, region), between texts of equal root; those not ``later`` are pivots first."""

    def join(table: pa.Table) -> pa.Table:
        ids, roots, labels, later = (table.column(c).to_numpy() for c in ("doc_id", "root", "label", "later"))
        order, found = np.lexsort((ids, later, roots)), []
        for own in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
            sets = shingle_sets(table.column("text").take(pa.array(own)).to_pylist(), words)
            found += [(ids[own[a]], ids[own[b]]) for a, b in link_region(sets, percent, labels[own])]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    rows = docs.join(placed.hint("merge"), "doc_id").select("doc_id", "text", "root", "label", "later", "region")
    return rows.groupBy("region").applyInArrow(join, "a long, b long")


def _links(docs: DataFrame, groups: DataFrame, words: int, percent: int, region_shingles: int) -> DataFrame:
    """Links within ``groups`` (doc_id, n_shingles, root), found from the documents' texts."""
    weights = groups.groupBy("root").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("members"))
    weights = materialize(weights.withColumn("blocks", F.ceil(F.col("weight") / region_shingles)), "group-weights")
    total, largest = weights.agg(F.sum("weight"), F.max("blocks")).first()
    packs = max(1, 2 * (total or 0) // region_shingles)
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks"))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    common = F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.col("members")) < COMMON_PIVOTS
    own = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("root"), F.lit(packs)))).when(common, all_blocks).otherwise(F.array(block))
    members = groups.join(weights.hint("merge"), "root")
    placed = members.select("doc_id", "root", F.col("doc_id").alias("label"), (~common).alias("later"), "blocks", F.explode(own).alias("block"))
    placed = placed.withColumn("region", F.struct(F.when(F.col("blocks") > 1, F.col("root")).alias("large"), "block"))
    links = materialize(_link_texts(docs, placed, words, percent), "document-links")
    if (largest or 0) < 2:
        return links
    large = members.where("blocks > 1").join(components(links).withColumnRenamed("root", "label").hint("merge"), F.col("doc_id") == F.col("node"), "left")
    large = materialize(large.select("doc_id", "n_shingles", "root", "blocks", F.coalesce("label", "doc_id").alias("label")), "large-groups")
    sizes = large.groupBy("root", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"))
    main = sizes.groupBy("root").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("weight").alias("all"), F.max_by("weight", F.struct("n", "label")).alias("joined"))
    main = main.where("all > joined").select("root", "main", F.ceil((F.col("all") - F.col("joined")) / region_shingles).alias("pieces"))
    outside = F.col("label") != F.col("main")
    piece = F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.col("pieces"))
    pairs = lambda blocks, pieces: F.flatten(F.transform(blocks, lambda i: F.transform(pieces, lambda j: F.struct(i.alias("block"), j.alias("piece")))))
    everywhere = pairs(F.array(block), F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    spread = F.when(outside, F.array_union(pairs(all_blocks, F.array(piece)), everywhere)).otherwise(everywhere)
    placed = large.join(main.hint("merge"), "root").select("doc_id", "root", "label", (~outside).alias("later"), F.explode(spread).alias("at"))
    placed = placed.withColumn("region", F.struct("root", "at"))
    return links.union(_link_texts(docs, placed, words, percent))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group ``docs`` (doc_id, text) by chains of similar texts.

    Two texts are linked when their shingles' intersection is at least
    ``percent`` of their union. Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to; each row of ``docs`` gives one row. Null
    texts and texts without words have no shingles and no links. Rows that repeat
    a doc_id count as one document. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = materialize(_set_digests(texts, words), "shingle-sets")
    copies = sets.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1 and digest is not null").drop("n")
    classes = sets.join(copies.hint("merge"), "digest", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    groups = components(_candidates(_regions(texts, words, percent)))
    roots = groups.select("root").distinct().select(F.col("root").alias("node"), "root")
    documents = classes.where("doc_id = first").dropDuplicates(["doc_id"])
    members = materialize(documents.join(groups.union(roots).hint("merge"), F.col("doc_id") == F.col("node")).select("doc_id", "n_shingles", "root"), "region-groups")
    found = components(_links(texts, members, words, percent, region_shingles))
    return classes.join(found.hint("merge"), F.col("first") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("root", "first").alias("component_id"))
