"""Removal of passages that repeat across a corpus, by hashing lines, sentences and runs of words.

Texts are cut into units at line breaks and sentence ends. A unit's digest is
taken after lower-casing, with white space and punctuation left out. Equal
digests are grouped over the whole corpus; the unit stays where it stands first,
by doc_id and place, and goes everywhere else.

Passages that begin or end inside a sentence are found by their runs of
``passage_words`` words, at every word. The smallest hash among the shorter runs
inside a run is its anchor, and neighbouring runs with the same anchor make a
block, so a shared passage consists of equal blocks but for its two ends. Blocks
are grouped first. Only those that are new, but whose anchor other blocks have
too, can hold an end; they alone are taken apart into single runs.

Repeats that touch or overlap form passages, which so reach to the true edges of
what is shared. They are reported with their places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.batches import bounded_slices
from trendlens.session import drop_table, materialize, table_location

#: Line breaks, and the white space after a sentence with the sign before it.
UNIT_END = re.compile(r"[\n.!?](?:(?<=\n)\n*|(?<!\n)[^\S\n]+)")
UNIT_WORDS = 4
PASSAGE_WORDS = 25
LINE_WORDS = 8
ANCHOR_WORDS = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SIGNS = bytes(i for i in range(128) if not chr(i).isalnum())


def _letters(words: list[str]) -> bytes:
    """The letters and digits of ``words``; all their characters, if there are none."""
    joined = "".join(words).encode("utf-8", "replace")
    left = joined.translate(None, _SIGNS)
    text = left.decode()
    if not text.isalnum():
        left = "".join(filter(str.isalnum, text)).encode()
    return left or joined


def units_of(text: str | None) -> Iterator[tuple[int, int, int, bytes]]:
    """Start, end, number of words and digest of each unit; short sentences join the next one."""
    text = text or ""
    start, words = 0, []
    ends = [(m.start() + (text[m.start()] != "\n"), m.end()) for m in UNIT_END.finditer(text)]
    for end, following in (*ends, (len(text), len(text))):
        words = text[start:end].lower().split()
        if len(words) < UNIT_WORDS and following < len(text) and text[end : end + 1] != "\n":
            continue
        if words:
            yield start, end, len(words), xxhash.xxh3_128_digest(_letters(words))
        start = following


def _numbered_units(text: str | None) -> Iterator[tuple[int, int, int, int, bytes]]:
    word = 0
    for unit in units_of(text):
        yield word, *unit
        word += unit[2]


def _again(digests: np.ndarray) -> np.ndarray:
    """Which of a document's digests it has had before."""
    again = np.ones(len(digests), bool)
    again[np.unique(digests, return_index=True)[1]] = False
    return again


def _units(docs: DataFrame) -> DataFrame:
    """All units of ``docs`` (doc_id, text), with the number of their first word and whether the document has had them before."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            units = []
            for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), strict=True):
                had = set()
                for unit in _numbered_units(text):
                    units.append((doc, *unit, unit[-1] in had))
                    had.add(unit[-1])
            columns = list(zip(*units, strict=True)) or [()] * 7
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "word", "start", "end", "words", "digest", "again"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return rows.mapInArrow(cut, "doc_id long, word int, start int, end int, words int, digest binary, again boolean")


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every character: a number for its lower-case letter or digit, 0 for others; and whether it is white space."""
    n = 0x110000
    letters = np.fromiter((ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, range(n))), np.uint64, n)
    return _mix(letters * _BASE), np.fromiter((chr(i).isspace() for i in range(n)), bool, n)


def _joined(words: np.ndarray, n: int) -> np.ndarray:
    """The hashes of the ``n`` words from each word on, joined from those of half as many."""
    if n == 1:
        return words
    k = n // 2
    half = _joined(words, k)
    pairs = half[: len(half) - k] * np.uint64(pow(int(_BASE), k, 1 << 64)) + half[k:]
    return pairs[: len(words) - n + 1] * _BASE + words[n - 1 :] if n % 2 else pairs


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the ``n`` values from each one on."""
    size = 1
    while size < n:
        step = min(size, n - size)
        values, size = np.minimum(values[: len(values) - step], values[step:]), size + step
    return values


class WordRuns(NamedTuple):
    """The runs of words that begin at each word of a text, and their blocks."""

    digests: np.ndarray
    #: Start and end of each run in the text.
    starts: np.ndarray
    ends: np.ndarray
    #: For each block its anchor and its first and last runs.
    anchors: np.ndarray
    first: np.ndarray
    last: np.ndarray


def word_runs(text: str | None, n: int) -> WordRuns:
    """All runs of ``n`` words of a text."""
    values, blanks = _characters()
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = np.ones(len(codes) + 2, bool)
    blank[1:-1] = blanks[codes]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < n:
        hashes, places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return WordRuns(hashes, places, places, hashes, places, places)
    letters = values[codes[starts[0] :]]
    firsts = starts - starts[0]
    before = np.cumsum(letters != 0) - (letters != 0)
    place = before - np.repeat(before[firsts], np.append(firsts[1:], len(letters)) - firsts)
    powers = np.cumprod(np.full(place.max() + 1, _BASE))
    words = _mix(np.add.reduceat(letters * powers[place], firsts))
    short = min(ANCHOR_WORDS, n)
    inside, digests = _mix(_joined(words, short)), _mix(_joined(words, n))
    anchors = _smallest(inside, n - short + 1)
    # A block ends where its anchor's last place leaves the run or the same value comes in again.
    begins = inside[n - short :] == anchors
    begins[1:] |= anchors[1:] != anchors[:-1]
    begins[0] = True
    first = np.flatnonzero(begins)
    return WordRuns(digests, starts[: len(digests)], ends[n - 1 :], anchors[first], first, np.append(first[1:], len(digests)) - 1)


def _shared(pieces: DataFrame, key: str, label: str) -> DataFrame:
    """The values of ``key`` that stand in several documents, with the first of these."""
    groups = pieces.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return materialize(groups.where("first < last").select(key, "first"), label)


def _repeats(pieces: DataFrame, label: str) -> DataFrame:
    """Those of ``pieces`` that stand in an earlier document or earlier in their own."""
    pieces = materialize(pieces, label)
    found = pieces.join(_shared(pieces, "digest", f"shared-{label}"), "digest", "left").where("again or doc_id > first")
    repeats = materialize(found.withColumn("first", F.coalesce("first", "doc_id")).drop("digest", "again"), f"repeated-{label}")
    drop_table(pieces.sparkSession, table_location(pieces))
    return repeats


def _blocks(texts: DataFrame, n: int) -> DataFrame:
    """The blocks of runs of ``n`` words of ``texts`` (doc_id, text). Equal digests stand for equal words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            found = []
            for text in rows.column("text"):
                runs = word_runs(text.as_py(), n)
                first, last = runs.first, runs.last
                digest = _mix((runs.digests[first] * _BASE ^ runs.digests[last]) + (last - first).astype(np.uint64))
                found.append((first.astype(np.int32), runs.starts[first].astype(np.int32), runs.ends[last].astype(np.int32), (last - first + n).astype(np.int32), digest.view(np.int64), _again(digest), runs.anchors.view(np.int64)))
            ids = rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "word", "start", "end", "words", "digest", "again", "anchor"])

    return texts.mapInArrow(cut, "doc_id long, word int, start int, end int, words int, digest long, again boolean, anchor long")


def _single_runs(texts: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The runs of ``n`` words in the blocks that begin at the words ``wanted`` (doc_id, blocks)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text", 1 << 20):
            for doc, text, blocks in zip(rows.column("doc_id"), rows.column("text"), rows.column("blocks"), strict=True):
                runs = word_runs(text.as_py(), n)
                at = np.flatnonzero(np.repeat(np.isin(runs.first, blocks.values.to_numpy()), runs.last - runs.first + 1))
                columns = [np.full(len(at), doc.as_py()), at.astype(np.int32), runs.starts[at].astype(np.int32), runs.ends[at].astype(np.int32), np.full(len(at), n, np.int32), runs.digests[at].view(np.int64), _again(runs.digests)[at]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "word", "start", "end", "words", "digest", "again"])

    return texts.join(wanted, "doc_id").mapInArrow(cut, "doc_id long, word int, start int, end int, words int, digest long, again boolean")


def _repeated_runs(docs: DataFrame, n: int) -> DataFrame:
    """The parts of ``docs`` made of runs of ``n`` words that stand in an earlier document or earlier in their own.

    The first place of a run always lies in a block that is new there, so single
    runs need to be compared only with those of other new blocks.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    blocks = materialize(_blocks(texts, n), "run-blocks")
    found = blocks.join(_shared(blocks, "digest", "shared-blocks"), "digest", "left")
    repeated = F.col("again") | (F.col("doc_id") > F.coalesce("first", "doc_id"))
    whole = materialize(found.where(repeated).select("doc_id", "word", "start", "end", "words", F.coalesce("first", "doc_id").alias("first")), "repeated-blocks")
    anchors = blocks.groupBy("anchor").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low < high").select("anchor")
    ends = found.where(~repeated).select("doc_id", "word", "anchor").join(anchors, "anchor")
    wanted = materialize(ends.groupBy("doc_id").agg(F.collect_set("word").alias("blocks")), "end-blocks")
    drop_table(docs.sparkSession, table_location(blocks))
    return whole.unionByName(_repeats(_single_runs(texts, wanted, n), "word-runs"))


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, line_words: int = LINE_WORDS) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that stand in an earlier document, or earlier in the same one.

    These are all shared runs of at least ``passage_words`` words, wherever they
    begin, and whole lines and sentences of at least ``line_words`` words
    together. Returns one row per removed passage: doc_id, start and end
    (characters of the original text), n_words, and first_docs, the first
    documents that have its parts. Null and empty texts give no row. Rows that repeat a doc_id count as one document.
    """
    repeats = _repeats(_units(docs), "text-units").unionByName(_repeated_runs(docs, passage_words))
    in_doc = Window.partitionBy("doc_id").orderBy("word", "words")
    stop = F.col("word") + F.col("words")
    reached = F.max(stop).over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    opened = repeats.withColumn("opens", F.when(F.col("word") <= reached, 0).otherwise(1))
    passages = opened.withColumn("passage", F.sum("opens").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max(stop) - F.min("word")).cast("long").alias("n_words"),
        F.array_sort(F.collect_set("first")).alias("first_docs"),
    ).where(F.col("n_words") >= line_words).drop("passage")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the texts that are left once the passages are cut out."""
    spans = passages.groupBy(F.col("doc_id").alias("cut_doc")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cut_spans"))
    rest = F.aggregate(
        "cut_spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda kept, s: F.struct(F.concat(kept.text, F.substring(docs["text"], kept.at + 1, s.start - kept.at)).alias("text"), s.end.alias("at")),
        lambda kept: F.concat(kept.text, F.substring(docs["text"], kept.at + 1, F.length(docs["text"]))),
    )
    joined = docs.join(spans, docs["doc_id"] == spans["cut_doc"], "left")
    text = F.when(spans["cut_spans"].isNull(), docs["text"]).otherwise(rest)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
