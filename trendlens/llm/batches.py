"""Helpers for the Arrow-batched text functions: bounded slices, text columns, byte hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = str.maketrans(UPPER, UPPER.lower())
SLICE_BYTES = 4 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else; null becomes the empty text.

    ``lower`` does just that to texts of ASCII characters only and is much
    faster than ``translate``, which the other texts take.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes in each piece (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def checked_fraction(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), the same ones on every run."""
    total = df.count()
    if total <= rows:
        return df
    slots = 1 << 20
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(slots)) < int(slots * rows / total))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """doc_id, text and label of about ``rows`` labelled documents (all, if there are fewer), the same ones on every run.

    ``labels`` has doc_id and label. The sample is drawn from it, so only the ids
    that were drawn are broadcast and no text is shuffled.
    """
    drawn = checked_fraction(labels.where("label in (0, 1)"), "doc_id", rows)
    return documents.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "label")), "doc_id")
