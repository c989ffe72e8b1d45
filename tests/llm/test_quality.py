"""Text features against plain-Python counts, the additive model on made-up labels, and scores of odd texts."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from trendlens.llm.quality import FEATURES, fit_additive, fit_quality, quality, text_features
from trendlens.llm.queries import score_quality


def plain_features(text):
    words = re.findall(rb"[^ \t-\r]+", text)
    lines = [line for line in text.split(b"\n") if line]
    count = lambda pattern: len(re.findall(pattern, text))
    share = lambda part, whole: part / max(whole, 1)
    signs, letters = count(rb"[^ \t-\r]"), count(rb"[A-Za-z]")
    marks = count(rb"[.,;:!?'\"()-]")
    return [
        np.log1p(len(words)), share(signs, len(words)), share(count(rb"[A-Z]"), letters), share(count(rb"[0-9]"), signs), share(marks, signs),
        share(count(rb"[^ \t-\r0-9A-Za-z\x80-\xff]") - marks, signs), share(count(rb"[\x80-\xff]"), signs), share(len(set(words)), len(words)),
        share(sum(a == b for a, b in zip(words, words[1:])), len(words)), share(sum(not re.search(rb"[A-Za-z\x80-\xff]", w) for w in words), len(words)),
        np.log1p(share(len(words), len(lines))), share(len(set(lines)), len(lines)), np.log1p(max(map(len, words), default=0)),
    ]


def test_features():
    rng = random.Random(6)
    texts = ["", " ", "\n\n", "a", "a\na\n\nb b b", "Ärger über Öl! 12 *** 7-8", "x" * 5000]
    texts += ["".join(rng.choices("aB9 .#é\n\t", k=rng.choice([5, 80, 700]))) for _ in range(60)]
    encoded = [t.encode() for t in texts]
    found = text_features(encoded)
    assert found.shape == (len(texts), len(FEATURES))
    assert np.allclose(found, [plain_features(t) for t in encoded])


def test_pairs_are_learned():
    """The label is the exclusive or of two features, which no sum of single features can tell."""
    features = np.random.default_rng(2).random((3000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    alone, paired = (fit_additive(features, labels, pairs=n) for n in (0, 1))
    hits = lambda model: ((model.total(model.bins(features)) > 0) == labels).mean()
    assert list(paired.pairs) == [(1, 3)]
    assert hits(alone) < 0.7 < 0.95 < hits(paired)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = {r.doc_id: r for r in score_quality(spark, folder).collect()}
    labels = [r for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if scored[r.doc_id].held_out]
    assert all(scored[r.doc_id].held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in labels)
    for label in (0, 1):
        assert np.mean([scored[r.doc_id].predicted == label for r in labels if r.quality == label]) > 0.95


@pytest.mark.parametrize("rows", [[], [("a b", None)], [("a b", 1)] * 3, [(None, 0), ("", 1), ("a b c", 7)]])
def test_odd_samples_and_texts(spark, rows):
    model = fit_quality(spark.createDataFrame(rows, "text string, label int"))
    texts = spark.createDataFrame([(None, 1), ("", 2), ("a " * 100_000, 3), ("a b", 4), ("a b", 4)], "text string, score int")
    scores = [r[0] for r in texts.select(quality(texts["text"], model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[3] == scores[4]
