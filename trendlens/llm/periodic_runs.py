"""Runs of repeating words in texts, found on a grammar that compresses them.

A run is a stretch of words that goes on repeating its first ``period`` words,
several times over. The words of a batch of texts are numbered and compressed
by Re-Pair: pairs of neighbours that occur often become new symbols, round by
round; what is left without repeats is joined two by two, so that each text ends
as one symbol.

The smallest symbol that holds a run whole has the run across the border between
its two parts. Each new symbol is therefore searched once, for runs across that
border, and these are moved to every place where the symbol stands. Smaller
symbols find parts of the same run; of each period only the widest stretches stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trendlens.llm.batches import bounded_slices

LEAST_WORDS = 6
#: How often the period must fit into a run. The search relies on at least four.
REPEATS = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Words:
    """Numbered words, with sums that tell whether two stretches are equal."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers
        self.powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(numbers), _BASE)]))
        values = np.random.default_rng(5).integers(1, 1 << 63, int(numbers.max(initial=0)) + 1, np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[numbers] * self.powers[:-1])])

    def repeats(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``start`` on stand there again right afterwards, but for chance hits."""
        middle = start + size
        return (self.sums[middle] - self.sums[start]) * self.powers[size] == self.sums[middle + size] - self.sums[middle]


def _squares(words: _Words, low: np.ndarray, border: np.ndarray, high: np.ndarray, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbol, period and start of stretches beside a border that may belong to a run across it.

    A run of four periods has two of them on one side, and the third next to these.
    """
    found = []
    longest = (high - low) // repeats
    for side, room in enumerate((border - low, high - border)):
        sizes = np.minimum(room // 2, longest)
        symbol = np.repeat(np.arange(len(low)), sizes)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        start = border[symbol] - (0 if side else 2 * period)
        numbers = words.numbers
        alike = np.flatnonzero((numbers[start] == numbers[start + period]) & (numbers[start + period - 1] == numbers[start + 2 * period - 1]))
        alike = alike[words.repeats(start[alike], period[alike])]
        symbol, period, start = symbol[alike], period[alike], start[alike]
        before, after = start - period >= low[symbol], start + 3 * period <= high[symbol]
        before[before] = words.repeats(start[before] - period[before], period[before])
        after[after] = words.repeats(start[after] + period[after], period[after])
        found.append(np.stack([symbol, period, start])[:, before | after])
    symbol, period, start = np.concatenate(found, axis=1)
    order = np.lexsort((period, symbol))
    return symbol[order], period[order], start[order]


def _runs_across(words: _Words, low: np.ndarray, border: np.ndarray, high: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Symbol, start, end and period of the runs across the borders of symbols that reach from ``low`` to ``high``."""
    symbols, periods, starts = _squares(words, low, border, high, repeats)
    runs = []
    for own in np.split(np.arange(len(symbols)), np.flatnonzero(np.diff(symbols)) + 1) if len(symbols) else ():
        symbol = symbols[own[0]]
        text = words.numbers[low[symbol] : high[symbol]]
        period, start = periods[own], starts[own] - low[symbol]
        while len(period):
            q, a = period[0], start[0]
            period, start = period[1:], start[1:]
            same = text[:-q] == text[q:]
            if not same[a : a + q].all():
                continue
            breaks = np.flatnonzero(~same)
            at = np.searchsorted(breaks, a)
            first = breaks[at - 1] + 1 if at else 0
            end = (breaks[at] if at < len(breaks) else len(same)) + q
            if end - first >= max(least, repeats * q):
                runs.append((symbol, low[symbol] + first, low[symbol] + end, q))
            known = (period % q == 0) & (start >= first) & (start + 2 * period <= end)
            period, start = period[~known], start[~known]
    return np.array(runs, np.int64).reshape(-1, 4)


def _frequent_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that become symbols in this round, and each one's kind.

    A repeated pair is replaced where it is more frequent than the pairs that
    overlap it; in a row of equal symbols every second pair is.
    """
    at = np.flatnonzero(joined)
    _, kind, count = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    weight = np.full(len(symbols) + 1, -1)
    weight[at + 1] = np.where(count > 1, rank, -1)[kind]
    rows = np.flatnonzero(np.diff(weight, prepend=-2))
    peak = (weight[rows] > np.append(-1, weight[rows[:-1]])) & (weight[rows] > np.append(weight[rows[1:]], -1))
    sizes = np.diff(np.append(rows, len(weight)))
    places = np.arange(len(weight)) - np.repeat(rows, sizes)
    chosen = np.flatnonzero(np.repeat(peak, sizes) & (places % 2 == 0)) - 1
    kinds = np.zeros(len(symbols), np.int64)
    kinds[at] = kind
    return chosen, kinds[chosen]


def find_runs(numbers: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS, repeats: int = REPEATS) -> np.ndarray:
    """All runs of the texts whose words are ``numbers[bounds[i]:bounds[i + 1]]``.

    Returns rows of text, start (in ``numbers``), end and period, sorted by text, start and period.
    """
    if repeats < 4:
        raise ValueError("a run needs at least four repeats")
    words, found = _Words(numbers), [np.zeros((0, 4), np.int64)]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    symbols, start = numbers.astype(np.int64), np.arange(len(numbers))
    new, compressing = int(symbols.max(initial=0)) + 1, True
    while True:
        joined = text[:-1] == text[1:]
        if not joined.any():
            break
        if compressing:
            chosen, kind = _frequent_pairs(symbols, joined)
            compressing = len(chosen) > len(symbols) // 32
        if not compressing:
            place = np.arange(len(text)) - np.searchsorted(text, text)
            chosen = np.flatnonzero(joined & (place[:-1] % 2 == 0))
            kind = np.arange(len(chosen))
        ends = np.append(start[1:], len(numbers))
        _, sample, kind = np.unique(kind, return_index=True, return_inverse=True)
        first = chosen[sample]
        runs = _runs_across(words, start[first], start[first + 1], ends[first + 1], least, repeats)
        if len(runs):
            order = np.argsort(kind, kind="stable")
            from_, to = np.searchsorted(kind[order], runs[:, 0]), np.searchsorted(kind[order], runs[:, 0], side="right")
            run = np.repeat(np.arange(len(runs)), to - from_)
            places = chosen[order[np.arange(len(run)) - np.repeat(np.cumsum(to - from_) - to, to - from_)]]
            moved = start[places] - start[first[runs[run, 0]]]
            found.append(np.stack([text[places], runs[run, 1] + moved, runs[run, 2] + moved, runs[run, 3]], axis=1))
        symbols[chosen] = new + kind
        new += len(sample)
        stays = np.ones(len(symbols), bool)
        stays[chosen + 1] = False
        symbols, start, text = symbols[stays], start[stays], text[stays]
    return _widest(np.concatenate(found))


def _widest(runs: np.ndarray) -> np.ndarray:
    """``runs`` without those that lie in another one of the same text and period."""
    runs = runs[np.lexsort((-runs[:, 2], runs[:, 1], runs[:, 3], runs[:, 0]))]
    group = np.cumsum(np.any(np.diff(runs[:, [0, 3]], axis=0, prepend=-1), axis=1))
    reach = runs[:, 2] + group * (runs[:, 2].max(initial=0) + 1)
    runs = runs[reach > np.append(-1, np.maximum.accumulate(reach)[:-1])[: len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = REPEATS) -> DataFrame:
    """The runs of every text of ``docs`` (doc_id, text), and the texts with each run cut to its first period.

    Words are divided by blanks. A run has at least ``least`` words and
    ``repeats`` of its smallest period, and no neighbouring word continues it.
    Returns for each row doc_id, runs (start, length and period in words, sorted
    by start and period) and collapsed (the words outside of repeats, joined by
    single spaces). Null and empty texts have no runs and collapse to the empty
    text. A text is held in memory whole, with some hundred bytes for each word.
    Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text", 1 << 21):
            lists = pc.ascii_split_whitespace(pc.fill_null(rows.column("text"), ""))
            words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
            real = pc.greater(pc.binary_length(words), 0)
            words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
            bounds = np.searchsorted(owner, np.arange(rows.num_rows + 1))
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), bounds, least, repeats)
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 1] + runs[:, 3], 1)
            np.add.at(dropped, runs[:, 2], -1)
            kept = np.cumsum(dropped)[:-1] == 0
            left = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[kept], np.arange(rows.num_rows + 1)), pa.int32()), words.filter(pa.array(kept)))
            columns = runs[:, 1] - bounds[runs[:, 0]], runs[:, 2] - runs[:, 1], runs[:, 3]
            spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUN_TYPE))
            offsets = pa.array(np.searchsorted(runs[:, 0], np.arange(rows.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(offsets, spans), pc.binary_join(left, " ")], ["doc_id", "runs", "collapsed"])

    kind = dict(docs.select("doc_id").dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
