"""Finding licence texts with a suffix automaton of their words.

All templates go into one generalised suffix automaton. A text's words run
through it and give matching statistics: for each word, the longest run ending
there that some template holds. Long runs that follow each other in a template
are chained into spans, and the share of the template's words that a span covers
tells how much of the licence it holds. Where templates share wording, the one
that covers most has the span. Short phrases that name a licence are found on
their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.llm.batches import ASCII_LOWER
from trendlens.llm.license_texts import TEMPLATES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
LONG_MATCH = 6
COVERED = 0.4
GAP = 3

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>,"
    " spans array<struct<label:string,start:long,end:long>>, score double"
)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(ASCII_LOWER))


class SuffixAutomaton:
    """Every run of words of several texts, with the texts that hold it."""

    def __init__(self, texts: list[list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length, self.holders = [-1], [0], [0]
        for number, words in enumerate(texts):
            state = 0
            for word in words:
                state = self._add(state, word)
                at = state
                while at > 0 and not self.holders[at] >> number & 1:
                    self.holders[at] |= 1 << number
                    at = self.link[at]

    def _state(self, length: int, following: dict[str, int], link: int, holders: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.holders.append(holders)
        return len(self.next) - 1

    def _split(self, source: int, word: str) -> int:
        """The state of exactly ``source``'s longest run followed by ``word``."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._state(self.length[source] + 1, dict(self.next[target]), self.link[target], self.holders[target])
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _add(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def long_matches(self, words: list[str], least: int) -> Iterator[tuple[int, int, int]]:
        """Runs of at least ``least`` words that can't go on: start, end and holders."""
        following, state, length = self.next, 0, 0
        for i, word in enumerate(words):
            if word in following[state]:
                state, length = following[state][word], length + 1
                continue
            if length >= least:
                yield i - length, i, self.holders[state]
            while state and word not in following[state]:
                state = self.link[state]
                length = self.length[state]
            if word in following[state]:
                state, length = following[state][word], length + 1
        if length >= least:
            yield len(words) - length, len(words), self.holders[state]


class LicenseScanner:
    """Phrases and templates made ready for scanning texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = [(p.split(), label) for p, label in phrases.items()]
        self.templates = [(label, words_of(text)) for label, text in templates.items()]
        self.automaton = SuffixAutomaton([words for _, words in self.templates])
        self.begins: list[dict[tuple[str, ...], list[int]]] = []
        for _, words in self.templates:
            begins: dict[tuple[str, ...], list[int]] = {}
            for at in range(len(words) - LONG_MATCH + 1):
                begins.setdefault(tuple(words[at : at + LONG_MATCH]), []).append(at)
            self.begins.append(begins)

    def places(self, words: list[str]) -> list[tuple[int, str]]:
        """Where the phrases stand: first word and label."""
        found = []
        for phrase, label in self.phrases:
            at = -1
            for _ in range(words.count(phrase[0])):
                at = words.index(phrase[0], at + 1)
                if words[at : at + len(phrase)] == phrase:
                    found.append((at, label))
        return found

    def chains(self, words: list[str], matches: list[tuple[int, int, int]], number: int) -> list[list[int]]:
        """Start, end and number of covered template words of the spans that hold parts of a template in its order."""
        template, chains, reached = self.templates[number][1], [], 0
        for start, end, holders in matches:
            if not holders >> number & 1:
                continue
            places = [at for at in self.begins[number][tuple(words[start : start + LONG_MATCH])] if template[at : at + end - start] == words[start:end]]
            onward = [at for at in places if at >= reached]
            if chains and onward and start - chains[-1][1] <= GAP:
                chains[-1][1:] = [end, chains[-1][2] + end - max(start, chains[-1][1])]
            else:
                chains.append([start, end, end - start])
                onward = places
            reached = onward[0] + end - start
        return chains

    def spans(self, words: list[str]) -> tuple[list[tuple[str, int, int]], dict[str, float]]:
        """Chained template spans, none inside a better one, and the share of each template that its best one covers."""
        matches = list(self.automaton.long_matches(words, LONG_MATCH))
        if not matches:
            return [], {}
        found = [(covered, start, end, label, len(template)) for number, (label, template) in enumerate(self.templates) for start, end, covered in self.chains(words, matches, number)]
        spans, shares = [], {}
        for covered, start, end, label, length in sorted(found, key=lambda f: (-f[0], f[1:])):
            if any(start < b and a < end for _, a, b in spans):
                continue
            spans.append((label, start, end))
            shares[label] = max(shares.get(label, 0.0), covered / length)
        return sorted(spans, key=lambda s: s[1]), shares

    def scan(self, text: str | None) -> dict:
        words = words_of(text)
        places = self.places(words)
        spans, shares = self.spans(words)
        base = {label for _, label in places}
        labels = base | {label for label, share in shares.items() if share >= COVERED}
        starts = [at for at, _ in places]
        return {
            "n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": sorted(base), "labels": sorted(labels),
            "spans": [{"label": label, "start": start, "end": end} for label, start, end in spans],
            "score": max([0.5 * (label in base) + (0.5 if label in base else 1.0) * share for label, share in shares.items()] + [0.5 * bool(base)]),
        }


def scan_licenses(text: Column, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> Column:
    """A struct for each whole text: its licence phrases and the template spans it holds.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases, ``spans`` of the templates, ``labels`` of both. Places count words
    from 0. A null text counts as empty: no words, no labels, score 0.
    """

    @F.arrow_udf(SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(phrases, templates)
        strings = pa.list_(pa.string())
        span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        kind = pa.struct([
            ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
            ("base_labels", strings), ("labels", strings), ("spans", pa.list_(span)), ("score", pa.float64()),
        ])
        for batch in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in batch], kind)

    return scan(text)
