"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, full-width letters, look-alike letters of
other scripts and digits or signs that stand for letters become plain letters,
everything that is not a letter or digit becomes a space. The lexicon holds word beginnings whose
share among toxic texts is well above that among clean ones; its weights are
the lower bounds of their log odds. Aho-Corasick finds all of them in one pass.
Matches inside an exception phrase do not count. Sums of weights, normalised by
the text's length, give the score through a logistic curve.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import bounded_slices, checked_fraction

#: Lower-case characters read as the letter below them: Cyrillic and Greek look-alikes, then digits and signs, and l as i, since 1 stands for both.
LOOK_ALIKES = dict(zip(
    "аеорсхуіјѕһԁвкмнт" "αορυνβεζηικμτχ" "013457@$l",
    "aeopcxyijshdbkmht" "aopuvbezhikmtx" "oieastasi", strict=True,
))
#: Greek capitals that look like another letter than their small forms do.
GREEK_CAPITALS = str.maketrans("ΝΥ", "NY")
LATIN_WORD = re.compile(r"\w*[A-Za-z]\w*")
#: Harmless phrases that hold words of most lexicons.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pathetic fallacy", "worthless stock", "idiot proof")
SHORTEST, LONGEST = 3, 12
SAMPLE_ROWS = 20_000
MAX_TERMS = 4_000


class _Folding(dict):
    """Translation table that is filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        self[code] = LOOK_ALIKES.get(letter, letter if letter.isalnum() else " ")
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        if "Ν" in text or "Υ" in text:  # in Greek words they stay what they are
            text = LATIN_WORD.sub(lambda word: word[0].translate(GREEK_CAPITALS), text)
    return text.lower().translate(_FOLDING)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with their weights, phrases to skip, and the logistic curve's three numbers."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.0, 10.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {fold(phrase)} ", (len(phrase) + 1, None))
        if len(found):
            found.make_automaton()
        return found if len(found) else None


def toxic_weight(text: str | None, automaton: ahocorasick.Automaton | None) -> tuple[float, int]:
    """Sum of the matched terms' weights and number of words of a text."""
    folded = fold(text)
    matches, skipped = [], []
    for end, (length, weight) in automaton.iter(f" {folded} ") if automaton else ():
        if weight is None:
            skipped.append((end - length, end))
        else:
            matches.append((end - length + 1, weight))
    if skipped:
        matches = [(at, w) for at, w in matches if not any(a <= at <= b for a, b in skipped)]
    return sum(w for _, w in matches), len(folded.split())


def _features(lexicon: Lexicon) -> Column:
    """A function of a text column: [weight per word, weight per root of the number of words]."""

    @F.arrow_udf("array<double>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton()
        for batch in texts:
            pairs = np.array([toxic_weight(t.as_py(), automaton) for t in batch], float).reshape(-1, 2)
            words = np.maximum(pairs[:, 1], 20.0)
            values = np.stack([pairs[:, 0] / words, pairs[:, 0] / np.sqrt(words)], axis=1)
            yield pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * len(batch) + 1, 2, dtype=np.int32)), pa.array(values.ravel()))

    return features


def _word_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each folded word stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            counts = Counter(), Counter()
            for text, label in zip(rows.column("text").to_pylist(), rows.column("label").to_pylist(), strict=True):
                counts[label].update({w for w in fold(text).split() if len(w) >= SHORTEST})
            words = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), **{k: pa.array([c[w] for w in words], pa.int64()) for k, c in zip(("clean", "toxic"), counts, strict=True)}})

    return labelled.mapInArrow(count, "word string, clean long, toxic long")


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a little shrinkage, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return tuple(float(v) for v in w)


def fit_lexicon(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, max_terms: int = MAX_TERMS) -> Lexicon:
    """Learn a lexicon from ``labelled`` (doc_id, text, label 0 or 1).

    About ``sample_rows`` labelled rows are used if there are more, and at most
    ``max_terms`` terms are kept; these bounds are what the driver holds. Rows
    with a null label are left out. Without toxic or clean rows the lexicon is
    empty and every text scores alike.
    """
    rows = labelled.select("doc_id", "text", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    sample = checked_fraction(rows, "doc_id", sample_rows).select("text", "label")
    words = _word_counts(sample).groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    starts = F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))), lambda n: F.substring(F.col("word"), F.lit(1), n))
    totals = words.agg(F.sum("clean").alias("all_clean"), F.sum("toxic").alias("all_toxic")).first()
    if not totals.all_clean or not totals.all_toxic:
        return Lexicon({}, curve=(0.0 if totals.all_toxic else -5.0, 0.0, 0.0))
    odds = F.log((F.col("toxic") + 0.5) / totals.all_toxic) - F.log((F.col("clean") + 0.5) / totals.all_clean)
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = (
        words.select(F.explode(starts).alias("term"), "clean", "toxic")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 3").select("term", (odds - 1.64 * spread).alias("weight")).where("weight > 1")
        .orderBy(F.desc("weight"), F.length("term"), "term").limit(max_terms).collect()
    )
    weights: dict[str, float] = {}
    for term, weight in best:  # one term for each chain of beginnings: the strongest, then the shortest
        if not any(term[:n] in weights for n in range(SHORTEST, len(term))) and not any(t.startswith(term) for t in weights):
            weights[term] = weight
    lexicon = Lexicon(weights)
    seen = sample.select(_features(lexicon)("text").alias("x"), "label").toPandas()
    return Lexicon(weights, curve=_fit_curve(np.stack(seen.x.to_list()), seen.label.to_numpy(float)))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The toxicity of each whole text, from 0 to 1; a null text scores as the empty one."""
    base, density, mass = lexicon.curve
    x = F.transform(F.array(_features(lexicon)(text)), lambda v: base + density * v[0] + mass * v[1])[0]
    return 1 / (1 + F.exp(-x))
