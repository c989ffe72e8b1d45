"""Periodic runs against a search that tries every start and period, on small made-up texts."""

import random
import re

import numpy as np
import pytest

from trendlens.llm.periodic_runs import find_runs, periodic_runs


def brute_runs(words, least=6, repeats=4):
    """Maximal stretches with their smallest period, by comparing every word with the one a period later."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                end = i + q
                if end - start >= max(least, repeats * q) and not any((start, end, p) in found for p in range(1, q)):
                    found[start, end, q] = (start, end - start, q)
                start = i + 1
    return sorted(found.values(), key=lambda r: (r[0], r[2]))


def made_up(rng):
    """Words of a small alphabet with repeated pieces, nested ones too."""
    words = []
    while len(words) < rng.choice([0, 3, 30, 200]):
        piece = rng.choices("abcd", k=rng.choice([1, 1, 2, 3, 7, 20]))
        words += (piece * rng.choice([1, 2, 4, 9]))[: rng.choice([5, 40, 200])]
        if rng.random() < 0.2:
            words += words[-12:] * 5
    return words


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [made_up(rng) for _ in range(12)]
    texts += [texts[0], ["a"] * 50, ["a", "b"] * 33 + ["a"], []]
    bounds = np.cumsum([0, *map(len, texts)])
    numbers = np.array([ord(w) - 97 for t in texts for w in t], np.int32)
    got = find_runs(numbers, bounds)
    for i, text in enumerate(texts):
        own = [(int(a - bounds[i]), int(b - a), int(q)) for t, a, b, q in got if t == i]
        assert own == brute_runs(text)


def test_texts(spark):
    texts = [None, "", " \t ", "one two", "x " * 7 + "end", "a b c d\n" * 5, "ä\x1fö ü " * 4 + "ä\x1fö", "so " + "na " * 5]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(4, texts[4], "x", "y"), (None, texts[4], None, None)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")).collect()
    assert len(got) == len(rows)
    for row, (doc, text, *_) in zip(got, rows, strict=True):
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = brute_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (doc, runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
