"""Language identification by character models with interpolated Kneser-Ney smoothing.

Runs of four characters are counted per language over all learning texts.
Spark turns the counts into smoothed log probabilities of a character after
the three before it. They are stored as sorted arrays of runs, each a 64-bit
number, in which a text's runs are found by binary search. A run that no language
has takes the probability of its shorter end, weighted by what its beginning
leaves for unseen characters. The language with the lowest cross-entropy
per character wins. A sample of the learning texts calibrates the score and the
cross-entropy beyond which a text fits no learned language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import bounded_slices, checked_fraction
from trendlens.session import materialize

ORDER = 4
DISCOUNT = 0.75
SAMPLE_ROWS = 4_000
NO_LANGUAGE = "und"


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """A 16-bit code for every character: its lower-case letter, or 0 for what is not a letter."""
    codes = np.zeros(0x110000, np.uint16)
    for c in range(0x110000):
        letter = chr(c)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[c] = low if low < 0xE000 else 0xE000 + low % 0x1FFF
    return codes


def _runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' runs of four characters as 64-bit numbers, and the text that each belongs to.

    Every text starts after three blanks; of neighbouring non-letters only the first counts.
    """
    padded = ["   " + (t or "") for t in texts]
    raw = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    code = _codes()[raw].astype(np.uint64)
    sizes = np.array([len(t) for t in padded], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    runs = code[3:] | code[2:-1] << 16 | code[1:-2] << 32 | code[:-3] << 48
    used = ((code[3:] | code[2:-1]) != 0) & (place[3:] > 2)  # the blanks before a text would belong to the one before it
    return runs[used], owner[3:][used]


def _ends(runs: np.ndarray, order: int) -> np.ndarray:
    """The runs' last ``order`` characters."""
    return runs & np.uint64((1 << 16 * order) - 1) if order < ORDER else runs


def count_runs(texts: DataFrame) -> DataFrame:
    """Counts of character runs in ``texts`` (text, lang): lang, run, n."""

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        run, at = np.unique(np.concatenate([r for r, _ in parts]), return_inverse=True)
        return run, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    def rows_of(lang: str, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        run, n = summed(parts)
        return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(run), pa.string()), "run": run.view(np.int64), "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for rows in bounded_slices(batches, "text", 1 << 20):
            langs, which = np.unique(rows.column("lang").to_pylist(), return_inverse=True)
            runs, owner = _runs(rows.column("text").to_pylist())
            for i, lang in enumerate(map(str, langs)):
                parts = counts.setdefault(lang, [])
                parts.append(np.unique(runs[which[owner] == i], return_counts=True))
                if sum(len(r) for r, _ in parts) > 1_000_000:
                    yield rows_of(lang, counts.pop(lang))
        yield from (rows_of(lang, parts) for lang, parts in counts.items())

    return texts.select("text", "lang").mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _by_language(table: DataFrame, key: str, value: Column, langs: list[str], missing: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """``table`` (lang, key) as sorted keys and a row of values for each, one per language."""
    columns = [F.coalesce(F.max(F.when(F.col("lang") == lang, value)), F.lit(missing)).cast("float").alias(f"v{i}") for i, lang in enumerate(langs)]
    rows = table.groupBy(F.col(key).alias("key")).agg(*columns).toPandas()
    keys = rows.key.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows.drop(columns="key").to_numpy(np.float32)[order]


def smoothed(counts: DataFrame, langs: list[str]) -> tuple[list[tuple[np.ndarray, ...]], float]:
    """Interpolated Kneser-Ney log probabilities of runs, and log weights of contexts for what never follows them.

    One entry for each order, longest first, with both as sorted keys and rows of
    values by language; then the log probability of a character that no language
    has. Shorter runs are counted by the different characters seen before them.
    """
    by_order = [counts]
    for order in range(ORDER - 1, 0, -1):
        tail = F.col("run").bitwiseAND(F.lit((1 << 16 * order) - 1)).alias("run")
        by_order.insert(0, materialize(by_order[0].select("lang", tail).groupBy("lang", "run").agg(F.count("*").alias("n")), "run-types"))
    every_lang = F.explode(F.array(*map(F.lit, langs))).alias("lang")
    tables, shorter, characters = [], None, max(1, by_order[0].select("run").distinct().count())
    for order, seen in enumerate(by_order, 1):
        before = F.shiftrightunsigned("run", 16).alias("before")
        contexts = seen.groupBy("lang", before).agg(F.sum("n").alias("total"), F.count("*").alias("types"))
        runs = seen.select("run").distinct()
        rows = runs.select("run", before, every_lang).join(seen, ["lang", "run"], "left").join(contexts, ["lang", "before"], "left")
        if shorter is None:
            lower = F.lit(1.0 / characters)
        else:
            tail = F.col("run").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))
            rows = rows.withColumn("tail", tail).join(shorter.select("lang", F.col("run").alias("tail"), F.col("p").alias("lower")), ["lang", "tail"])
            lower = F.col("lower")
        own = F.greatest(F.coalesce("n", F.lit(0)) - DISCOUNT, F.lit(0.0))
        p = F.when(F.col("total").isNull(), lower).otherwise((own + DISCOUNT * F.col("types") * lower) / F.col("total"))
        shorter = materialize(rows.select("lang", "run", p.alias("p")), "run-probabilities")
        left = F.log(DISCOUNT * F.col("types") / F.col("total"))
        tables.insert(0, (*_by_language(shorter, "run", F.log("p"), langs), *_by_language(contexts, "before", left, langs)))
    return tables, -float(np.log(characters))


@dataclass(frozen=True)
class LanguageModel:
    """The languages, and what ``smoothed`` found."""

    langs: list[str]
    orders: list[tuple[np.ndarray, ...]]
    unseen: float
    sharpness: float = 0.1
    worst: float = 99.0

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and how many characters counted."""
        runs, owner = _runs(texts)
        values = np.zeros((len(runs), len(self.langs)), np.float32)
        left = np.arange(len(runs))
        for order, (keys, rows, contexts, weights) in zip(range(ORDER, 0, -1), self.orders, strict=True):
            ends = _ends(runs[left], order)
            at = np.minimum(np.searchsorted(keys, ends), len(keys) - 1)
            hit = keys[at] == ends
            values[left[hit]] += rows[at[hit]]
            left, before = left[~hit], ends[~hit] >> np.uint64(16)
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            known = contexts[at] == before
            values[left[known]] += weights[at[known]]
        values[left] += self.unseen
        n = np.bincount(owner, minlength=len(texts))
        sums = np.stack([np.bincount(owner, values[:, i], len(texts)) for i in range(len(self.langs))], axis=1)
        return -sums / np.maximum(n, 1)[:, None], n

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text fits it."""
        entropy, n = self.cross_entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        weight = self.sharpness * np.minimum(n, 400)[:, None]
        score = 1 / np.exp(-np.minimum(weight * (entropy - lowest[:, None]), 700)).sum(axis=1)
        letters = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        names = [self.langs[b] if ok else NO_LANGUAGE for b, ok in zip(best, letters, strict=True)]
        return names, np.where(letters, score, 0.0), letters & (lowest <= self.worst)


def fit_languages(texts: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from all rows of ``texts`` (doc_id, text, lang); None if no row has both a text and a language.

    The driver and each executor hold all runs of up to four characters that the
    texts have, with a number for each language. About ``sample_rows`` texts
    calibrate the score.
    """
    known = texts.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = materialize(count_runs(known), "run-counts")
    langs = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if not langs:
        return None
    model = LanguageModel(langs, *smoothed(counts, langs))
    sample = checked_fraction(known, "doc_id", sample_rows)
    scored = sample.select("lang", _entropies(model)("text").alias("e")).toPandas()
    values = np.stack(scored.e.to_list())
    entropy, n = values[:, 1:], np.minimum(values[:, :1], 400)
    truth = np.searchsorted(langs, scored.lang)
    own = entropy[np.arange(len(truth)), truth]

    def loss(sharpness: float) -> float:
        z = -sharpness * n * (entropy - own[:, None])
        return float(np.logaddexp.reduce(z, axis=1).mean())

    return replace(model, sharpness=min((2.0**-k for k in range(12)), key=loss), worst=float(own.mean() + 4 * own.std()))


def _entropies(model: LanguageModel):
    shared = model

    @F.arrow_udf("array<double>")
    def entropies(texts: pa.Array) -> pa.Array:
        parts = [shared.cross_entropies(texts.slice(i, 100).to_pylist()) for i in range(0, max(1, len(texts)), 100)]
        entropy, n = (np.concatenate(p) for p in zip(*parts, strict=True))
        return pa.array(list(np.column_stack([n, entropy])), pa.list_(pa.float64()))

    return entropies


def language(text: Column, model: LanguageModel | None, spark) -> Column:
    """A struct for each whole text: lang, score from 0 to 1, and whether the text fits the language.

    A text without letters, or any text if nothing was learned, is ``und`` with score 0.
    """
    if model is None:
        return F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("fits"))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, fits boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for rows in bounded_slices([pa.RecordBatch.from_arrays([batch], ["text"])], "text", 1 << 20):
                names, score, fits = shared.value.predict(rows.column("text").to_pylist())
                parts.append(pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(fits)], ["lang", "score", "fits"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("fits", pa.bool_())]))

    return predict(text)
