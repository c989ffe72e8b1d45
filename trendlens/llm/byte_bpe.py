"""Byte-level BPE encoding and decoding over Arrow batches.

A rank file gives every token's bytes and rank. Bytes are written as printable
characters, one each, so that the BPE model of the ``tokenizers`` library can
work on text; its merges follow from the ranks. Texts are split by the
vocabulary's pattern and each piece is encoded separately. Decoding turns ids
back into bytes, so characters split over tokens come out whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import models

from trendlens.llm.batches import bounded_slices

#: Split pattern of the vocabulary, with white space as Unicode defines it.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_WORDS = 150_000
CACHED_LENGTH = 60


def byte_characters() -> dict[int, str]:
    """A printable character for every byte: itself where Latin-1 has one, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens whose merge makes ``token`` when lower ranks merge first."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> tuple[list[bytes], list[tuple[str, str]]]:
    """Tokens by id and the merges of a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shown = byte_characters()
    merges = [
        tuple("".join(map(shown.__getitem__, part)) for part in _last_merge(token, ranks))
        for token in sorted(ranks, key=ranks.__getitem__) if len(token) > 1
    ]
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens, merges


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes], merges: list[tuple[str, str]]):
        shown = byte_characters()
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.to_characters = {b: c for b, c in shown.items()}
        vocabulary = {"".join(map(shown.__getitem__, t)): i for i, t in enumerate(tokens) if t}
        self.model = models.BPE(vocab=vocabulary, merges=merges)
        self.pattern = regex.compile(PATTERN)
        self.words: dict[str, bytes] = {}

    def _pieces(self, text: str) -> bytes:
        """Encode a text piece by piece; ids as 32-bit integers."""
        ids = []
        for piece in self.pattern.findall(text):
            characters = piece.encode("utf-8", "replace").decode("latin-1").translate(self.to_characters)
            ids += [token.id for token in self.model.tokenize(characters)]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids.

        A single space between two other characters always begins a new
        piece, so words with their space in front can be encoded once and
        remembered. Texts with other runs of white space are split as a whole.
        """
        first, *words = text.split(" ")
        found = list(map(self.words.get, words))
        if None in found or first[-1:].isspace() or (words and not first):
            if (words and not first) or any(not w or w[0].isspace() or w[-1].isspace() for w in (first or "-", *words)):
                return np.frombuffer(self._pieces(text), np.int32)
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self.words.get(words[i]) or self._pieces(" " + words[i])
                    if len(words[i]) <= CACHED_LENGTH:
                        self.words[words[i]] = found[i]
        return np.frombuffer(self._pieces(first) + b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Each token's first character in the text; a token that begins inside a character gets that one."""
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.lengths[ids]) - self.lengths[ids]].astype(np.int32)


_CODECS: dict[int, ByteBpe] = {}


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


#: What ``encode_texts`` can return besides the key.
OUTPUTS = {"token_ids": "array<int>", "token_starts": "array<int>", "decoded": "binary"}


def encode_texts(
    docs: DataFrame, rank_file: str | None = None, key: str = "doc_id", text: str = "text", outputs: Sequence[str] = tuple(OUTPUTS)
) -> DataFrame:
    """Token ids, their character offsets and the decoded bytes of every row's whole text.

    Returns ``key`` and the asked ones of token_ids, token_starts and decoded;
    the latter comes from the ids alone. A null text counts as empty and has no tokens; every input
    row gives one row, and other columns are ignored. ``rank_file`` is read on
    Spark's driver and sent to the executors; it defaults to
    ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    name = hash(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _CODECS:
            _CODECS[name] = ByteBpe(*vocabulary.value)
        codec = _CODECS[name]
        for rows in bounded_slices(batches, "text"):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            ids = [codec.encode(t) for t in texts]
            made = {
                "token_ids": lambda ids=ids: _lists(ids),
                "token_starts": lambda texts=texts, ids=ids: _lists(list(map(codec.offsets, texts, ids))),
                "decoded": lambda ids=ids: pa.array(map(codec.decode, ids), pa.binary()),
            }
            yield pa.RecordBatch.from_arrays([rows.column("key"), *(made[o]() for o in outputs)], ["key", *outputs])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"{o} {OUTPUTS[o]}" for o in outputs)])
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)
