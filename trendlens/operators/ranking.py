"""Top-k, numbering and ranking, globally or within groups.

Two orders are used throughout: a measure descending with NULL last, then
(for numbering and top-k) an entity ascending with NULL last as the
tie-break. ``rank`` never uses the tie-break, so equal totals share a rank
and the next rank skips.

Full orderings are distributed. A window would pull each group (worldwide,
every video) into one task. Instead, rows are range-partitioned and sorted on
the full key, so that a large tie is still spread by the entity, and written
out. A row's place within its partition plus the group's rows in earlier
partitions gives its number. Sets that don't grow with the data, such as
categories, can use a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import materialize

RANKING_TABLE = "ranking"


def _order(by: str, tie: Sequence[str]) -> list[Column]:
    return [F.col(by).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tie]


def top_k(
    df: DataFrame,
    by: str,
    k: int,
    tie: Sequence[str] = (),
    per: Sequence[str] = (),
    number: str | None = None,
) -> DataFrame:
    """The first ``k`` rows by ``by`` descending (NULL last), ties by ``tie`` ascending.

    Globally this plans a ``TakeOrderedAndProject`` (each task keeps its own
    top k, then one merge of k rows per task). Within groups it filters on
    ``row_number() <= k``, which Spark turns into a ``WindowGroupLimit``
    before and after the shuffle, so a hot group is cut to k rows on every
    input partition before it moves. ``number`` names an optional output
    column holding the position (1..k).
    """
    if k < 1:
        raise ValueError("k must be positive")
    order = _order(by, tie)
    if not per:
        out = df.orderBy(*order).limit(k)
        if number:
            # At most k rows remain, so a global window over them is cheap.
            out = out.withColumn(number, F.row_number().over(Window.orderBy(*order)).cast("long"))
        return out
    w = Window.partitionBy(*per).orderBy(*order)
    rn = number or "_row_num"
    out = df.withColumn(rn, F.row_number().over(w).cast("long")).where(F.col(rn) <= F.lit(k))
    return out if number else out.drop(rn)


def positions(
    df: DataFrame,
    by: str,
    tie: Sequence[str] = (),
    per: Sequence[str] = (),
    method: str = "number",
    name: str = "position",
    strategy: str = "range",
    num_partitions: int | None = None,
) -> DataFrame:
    """Attach every row's position within its ``per`` group.

    ``method='number'`` gives 1, 2, 3 ... ordered by ``by`` descending (NULL
    last) and then ``tie`` ascending; ``method='rank'`` gives tied values
    the same rank and skips after them (1, 1, 3), using ``by`` alone.
    ``strategy='range'`` holds at any size; ``'window'`` orders each group in
    one task and is for groups of bounded size. The result column is a long.
    """
    if method not in ("number", "rank"):
        raise ValueError(f"unknown method {method!r}")
    if strategy == "window":
        order = _order(by, tie) if method == "number" else _order(by, ())
        w = Window.partitionBy(*per).orderBy(*order)
        fn = F.row_number() if method == "number" else F.rank()
        return df.withColumn(name, fn.over(w).cast("long"))
    if strategy != "range":
        raise ValueError(f"unknown strategy {strategy!r}")
    numbered = _range_numbers(df, _order(by, tie), list(per), name, num_partitions)
    return numbered if method == "number" else _share_ties(numbered, [*per, by], name)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where NULL equals NULL; the keys of ``right`` are dropped."""
    renamed = right.withColumnsRenamed({k: f"_s_{k}" for k in keys})
    return left.join(renamed, [left[k].eqNullSafe(renamed[f"_s_{k}"]) for k in keys], how).drop(*[f"_s_{k}" for k in keys])


def _range_numbers(df: DataFrame, order: list[Column], per: list[str], name: str, num_partitions: int | None) -> DataFrame:
    """Number the rows of each ``per`` group in ``order`` with one shuffle of the rows."""
    keys = [F.col(p).asc_nulls_first() for p in per] + order
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    # The id holds the partition in its upper bits and the row's place in the lower 33.
    # Written once: the offsets and the rows must see the same partitions.
    rows = materialize(ranged.sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()), RANKING_TABLE)
    rows = rows.withColumn("_part", F.shiftright("_id", 33))
    blocks = rows.groupBy("_part", *per).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*per).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = blocks.select("_part", *per, (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return _null_safe_join(rows, materialize(shifts, f"{RANKING_TABLE}-shifts"), ["_part", *per]).select(*df.columns, (F.col("_id") + F.col("_shift")).alias(name))


def _share_ties(numbered: DataFrame, tied_on: list[str], name: str) -> DataFrame:
    """Give rows that are equal in ``tied_on`` the smallest of their numbers."""
    ties = numbered.groupBy(*tied_on).agg(F.min(name).alias("_rank"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    joined = _null_safe_join(numbered, materialize(ties, f"{RANKING_TABLE}-ties"), tied_on, "left")
    return joined.withColumn(name, F.coalesce("_rank", name)).drop("_rank")
