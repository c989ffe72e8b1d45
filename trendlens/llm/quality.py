"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few shares and sizes, such as its share of signs or
of different words. Every feature is cut into bins. Boosting goes round the
features in turn and fits a shallow tree on one of them at a time; the trees of
a feature add up to a table with one number for each of its bins. The pairs of
features that explain most of what is left get tables of their own. A text's
score is the sum of the numbers looked up for it, on the logistic scale, so the
tables also say why a text scores as it does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "words", "letters per word", "share of capitals", "share of digits", "share of sentence marks", "share of other signs",
    "share of non-ASCII", "share of different words", "share of words that repeat the last one", "share of words without letters",
    "words per line", "share of different lines", "longest word",
)
BINS = 32
ROUNDS = 150
PAIRS = 6
RATE = 0.1
LEAST_ROWS = 10
SLICE_BYTES = 1 << 19

#: Kinds of bytes: blank, line break, digit, capital, small letter, sentence mark, other sign, part of a non-ASCII character.
_KINDS = np.full(256, 6, np.uint8)
_KINDS[[32, *range(9, 14)]] = 0
_KINDS[10] = 1
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123], _KINDS[128:] = 2, 3, 4, 7
_KINDS[list(b".,;:!?'\"()-")] = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)


def _pieces(breaks: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, end and content number of the stretches of bytes between ``breaks``."""
    starts = np.flatnonzero(breaks[:-1] & ~breaks[1:]) + 1
    ends = np.flatnonzero(~breaks[:-1] & breaks[1:]) + 1
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(int((ends - starts).max(initial=0)), _BASE)]))
    place = np.arange(len(breaks)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(breaks)]])))
    inside = ~breaks
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(inside, hashes * powers[np.where(inside, place, 0)], np.uint64(0)))])
    return np.searchsorted(bounds, starts, side="right") - 1, starts, ends, sums[ends] - sums[starts]


def _different(owner: np.ndarray, numbers: np.ndarray, texts: int) -> np.ndarray:
    order = np.lexsort((numbers, owner))
    first = np.append(True, (np.diff(owner[order]) != 0) | (numbers[order][1:] != numbers[order][:-1]))[: len(order)]
    return np.bincount(owner[order][first], minlength=texts)


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty text has zeros only."""
    data = np.frombuffer(b"\n" + b"".join(t + b"\n" for t in texts), np.uint8)
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    kinds, n = _KINDS[data], len(texts)
    counts = np.stack([np.diff(np.append(0, np.cumsum(kinds == k))[bounds]) for k in range(8)], axis=1)
    owner, starts, ends, numbers = _pieces(kinds < 2, _VALUES[data], bounds)
    words = np.bincount(owner, minlength=n)
    longest = np.zeros(n)
    np.maximum.at(longest, owner, ends - starts)
    again = np.append(False, (numbers[1:] == numbers[:-1]) & (owner[1:] == owner[:-1]))[: len(owner)]
    letters = np.append(0, np.cumsum((kinds == 3) | (kinds == 4) | (kinds == 7)))
    bare = letters[ends] == letters[starts]
    line_owner, _, _, line_numbers = _pieces(kinds == 1, _VALUES[data], bounds)
    lines = np.bincount(line_owner, minlength=n)
    share = lambda part, whole: part / np.maximum(whole, 1)
    signs = counts[:, 2:].sum(axis=1)
    return np.stack([
        np.log1p(words), share(signs, words), share(counts[:, 3], counts[:, 3] + counts[:, 4]), share(counts[:, 2], signs),
        share(counts[:, 5], signs), share(counts[:, 6], signs), share(counts[:, 7], signs), share(_different(owner, numbers, n), words),
        share(np.bincount(owner[again], minlength=n), words), share(np.bincount(owner[bare], minlength=n), words),
        np.log1p(share(words, lines)), share(_different(line_owner, line_numbers, n), lines), np.log1p(longest),
    ], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges of each feature, a table for each feature and for some pairs, and the constant."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    base: float = 0.0

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, features.T, strict=True)], axis=1)

    def total(self, bins: np.ndarray) -> np.ndarray:
        """The sum of all numbers that the tables hold for each row of ``bins``."""
        found = self.base + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        for (i, j), table in self.pairs.items():
            found += table[bins[:, i], bins[:, j]]
        return found


def _best_cut(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Gain and place of the cut that divides a row of bins best; no gain if a side would have too few rows."""
    g, h, n = (np.cumsum(v)[:-1] for v in (gradient, weight, rows))
    all_g, all_h = gradient.sum(), weight.sum() + 1
    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h) - all_g**2 / all_h
    gain[(n < LEAST_ROWS) | (rows.sum() - n < LEAST_ROWS)] = 0
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step for each bin, from a tree of at most 2 to the ``depth`` leaves."""
    gain, cut = _best_cut(gradient, weight, rows) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(gradient[s], weight[s], rows[s], depth - 1) for s in (slice(cut), slice(cut, None))])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that cuts one feature first, then the other one on each side."""
    best = (0.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, h, n = (v.T if turned else v for v in (gradient, weight, rows))
        _, cut = _best_cut(g.sum(axis=1), h.sum(axis=1), n.sum(axis=1))
        steps = np.zeros_like(g)
        for side in (slice(cut), slice(cut, None)) if cut else (slice(None),):
            steps[side] = _tree(g[side].sum(axis=0), h[side].sum(axis=0), n[side].sum(axis=0), 1)
        gain = float((2 * steps * g - steps**2 * h).sum())
        if gain > best[0]:
            best = gain, steps.T if turned else steps
    return best


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = BINS, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Fit labels of 0 and 1 by cyclic boosting, on features first and on the ``pairs`` strongest pairs afterwards."""
    width = features.shape[1]
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, np.zeros((width, bins)), base=float(np.log(share / (1 - share))))
    places, total = model.bins(features), np.full(len(labels), model.base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return tuple(np.bincount(at, v, size) for v in (labels - chance, chance * (1 - chance), np.ones(len(at))))

    for _ in range(rounds):
        for i in range(width):
            steps = RATE * _tree(*sums(places[:, i], bins))
            model.tables[i] += steps
            total += steps[places[:, i]]
    grid = {p: places[:, p[0]] * bins + places[:, p[1]] for p in combinations(range(width), 2)}
    tree = lambda p: _pair_tree(*(v.reshape(bins, bins) for v in sums(grid[p], bins * bins)))
    strongest = sorted(grid, key=lambda p: -tree(p)[0])[:pairs]
    model.pairs = {p: np.zeros((bins, bins)) for p in strongest}
    for _ in range(rounds // 3):
        for p in strongest:
            steps = RATE * tree(p)[1]
            model.pairs[p] += steps
            total += steps.ravel()[grid[p]]
    return model


def _in_slices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Features of ``texts``, a bounded number of bytes at a time."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size > SLICE_BYTES:
            yield text_features(held)
            held, size = [], 0
    if held:
        yield text_features(held)


def fit_quality(labelled: DataFrame) -> AdditiveModel:
    """Learn from ``labelled`` (text, label 0 or 1), whose features are gathered on the driver: pass a bounded sample.

    Rows with another or no label are left out. Without rows every text scores one half.
    """

    @F.arrow_udf("array<double>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.concatenate([np.zeros((0, len(FEATURES))), *_in_slices(batch)])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(FEATURES), pa.int32()), pa.array(found.ravel()))

    rows = labelled.where("label in (0, 1)").select(features("text").alias("x"), F.col("label").cast("double").alias("y")).toPandas()
    if rows.empty:
        return AdditiveModel([np.zeros(0)] * len(FEATURES), np.zeros((len(FEATURES), BINS)))
    order = np.lexsort((*np.stack(rows.x.to_list()).T, rows.y))  # the same model whatever order the rows come in
    return fit_additive(np.stack(rows.x.to_list())[order], rows.y.to_numpy()[order])


def quality(text: Column, model: AdditiveModel) -> Column:
    """The quality of each whole text, from 0 to 1; a null text scores as the empty one."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [model.total(model.bins(features)) for features in _in_slices(batch)]
            yield pa.array(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *found]))))

    return score(text)
