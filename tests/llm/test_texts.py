"""Tokens, toxicity, languages, licences, archives and neighbours on small made-up inputs."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from trendlens.llm import byte_bpe, warc
from trendlens.llm.language_id import fit_languages, language
from trendlens.llm.licenses import TEMPLATES, LicenseScanner, SuffixAutomaton, scan_licenses
from trendlens.llm.neighbours import nearest_neighbours
from trendlens.llm.toxicity import fit_lexicon, fold, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "a  b", "x \n y\n", "it's WE'LL 42nd", "né 日本語 🙂 ́", "a" * 5000, "<|endoftext|>", "\x00\x1c\x85 z ", " lead"]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_tokens_match_and_decode(spark):
    rng = random.Random(8)
    texts = ODD + ["".join(chr(rng.choice([32, 32, 10, 97, 46, rng.randrange(1, 0x2FF), rng.randrange(0x3000, 0xD000)])) for _ in range(60)) for _ in range(200)]
    tokens, _ = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for row in byte_bpe.encode_texts(frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == known.encode_ordinary(text) and bytes(row.decoded) == text.encode()
        assert row.token_starts == sorted(row.token_starts) and all(0 <= s < len(text) for s in row.token_starts)


def test_toxicity_learns_folded_words(spark):
    """Made-up insults, also in disguise, decide the labels."""
    rng = random.Random(1)
    plain = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}x" for _ in range(30))
    texts = [plain() + (" zonkhead " if i % 5 == 0 else " ") + plain() for i in range(300)]
    rows = frame(spark, texts).withColumn("label", (F.col("doc_id") % 5 == 0).cast("int"))
    lexicon = fit_lexicon(rows)
    odd = frame(spark, [plain() + " Z0NKHEADS", plain(), None, "", "zоnkhead"])
    score = [r.s for r in odd.select("doc_id", toxicity(F.col("text"), lexicon).alias("s")).orderBy("doc_id").collect()]
    assert score[0] > 0.3 > max(score[1:4]) and score[4] > 0.3
    assert fit_lexicon(rows.where("label = 0")).weights == {}


def test_disguised_words_fold_like_plain_ones():
    """Made-up disguises: digits, capitals of other scripts and full-width letters."""
    for plain, disguises in {"loser": ["1oser", "LОSЕR", "ｌｏｓｅｒ"], "worthless": ["worth1ess"], "moron": ["МORON", "мOR0Ν"], "think": ["ТНINК"]}.items():
        assert {fold(word) for word in disguises} == {fold(plain)}
    assert fold("ΝΥΜΗ") == fold("νυμη") and fold("ВКМНТ") == fold("вкмнт")


def test_languages(spark):
    rng = random.Random(3)
    words = {"xx": ["lorem", "ipsum", "dolor", "amet"], "yy": ["kjøtt", "brød", "fisk", "gård"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    known = spark.createDataFrame([*rows, (900, None, "xx"), (901, "text", None)], "doc_id long, text string, lang string")
    model = fit_languages(known)
    asked = frame(spark, ["Ipsum lorem!", "FISK og brød", None, "123 !?", ""])
    found = [r.f for r in asked.select("doc_id", language(F.col("text"), model, spark).alias("f")).orderBy("doc_id").collect()]
    assert [f.lang for f in found] == ["xx", "yy", "und", "und", "und"] and all(0 <= f.score <= 1 for f in found)
    assert fit_languages(known.where("lang is null")) is None


def test_licences(spark):
    texts = ["The MIT license, mit-LICENSE and Apache License.", f"x y {TEMPLATES['bsd']} z", "mit", None, "GNU General\nPublic License"]
    found = [r.f for r in frame(spark, texts).select("doc_id", scan_licenses(F.col("text")).alias("f")).orderBy("doc_id").collect()]
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (8, 3, 1, 6, ["apache", "mit"])
    assert found[1].base_labels == [] and found[1].labels == ["bsd"] and found[1].spans[0].start == 2 and found[1].score == 1
    assert [f.n_base for f in found[2:]] == [0, 0, 1] and found[3].n_words == 0 and found[3].first_word is None


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ä b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "x\ny", "z" * 100_000)]
    folder = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, 2)
    rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), warc.sha1_base32(payload))
        assert rows[page_id].payload is None or bytes(rows[page_id].payload) == payload


@pytest.mark.parametrize("pack", [warc.gzip_member, bytes])
def test_salvage_skips_damaged_records(pack):
    """Deliberately damaged archives lose the damaged record only."""
    records = [pack(warc.make_record(i, None, b"payload %d" % i * 9, None)) for i in range(5)]
    broken = bytearray(records[2])
    broken[-30] ^= 0x55
    data = records[0] + b"junk" + records[1] + bytes(broken) + records[3] + records[4][:-20]
    found = list(warc.salvage(data))
    assert [r["record_id"] for r in found if "record_id" in r] == [0, 1, 3]
    gaps = [(r["start"], r["end"]) for r in found if "problem" in r]
    assert len(gaps) == 3 and gaps[0] == (len(records[0]), len(records[0]) + 4) and gaps[2][1] == len(data)


def test_salvage_reads_members_of_several_records():
    """Deliberately damaged archives that were compressed as a whole keep their sound records."""
    records = [warc.make_record(i, None, random.Random(i).randbytes(3000), None) for i in range(5)]
    ids = lambda data: [r["record_id"] for r in warc.salvage(data) if "record_id" in r]
    broken = bytearray(records[2])
    broken[-30] ^= 0x55
    inside = warc.gzip_member(b"".join([*records[:2], bytes(broken), *records[3:]]))
    assert ids(inside + warc.gzip_member(records[2])) == [0, 1, 3, 4, 2]
    whole = warc.gzip_member(b"".join(records))
    assert ids(whole[:-2000]) == [0, 1, 2, 3]
    flipped = bytearray(whole)
    flipped[-5] ^= 0x55
    assert ids(bytes(flipped) + warc.gzip_member(records[0])) == [0, 1, 2, 3, 4, 0]


def test_block_digests_are_optional():
    record = warc.make_record(1, None, b"payload", None)
    digest = next(line for line in record.split(b"\r\n") if line.startswith(b"WARC-Block-Digest"))
    for other, valid in {b"X: y": True, b"WARC-Block-Digest: crc9:1": True, b"WARC-Block-Digest: sha256:00": False}.items():
        found, = warc.salvage(warc.gzip_member(record.replace(digest, other)))
        assert ("record_id" in found) == valid


def test_neighbours(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 1500)] + 0.2 * rng.normal(size=(1500, 16))).astype(np.float32)
    x[700:760] = x[700]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0], [None] * 16]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=10, block_rows=400).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    products, hits = x.astype(float) @ x.astype(float).T, 0
    for q in range(0, 1500, 20):
        order = [i for i in np.lexsort((np.arange(1500), -products[q].round(9))) if i != q][:10]
        assert all(abs(products[q, i] - s) < 1e-9 for i, s in found[q])
        hits += len(set(order) & {i for i, _ in found[q]})
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 750
    assert nearest_neighbours(rows.where("vec_id >= 1500 and vec_id != 1503"), F.lit(True)).count() == 0


def test_long_matches_equal_brute_force():
    rng = random.Random(8)
    templates = [rng.choices("abc", k=n) for n in (30, 12, 40, 7)]
    automaton = SuffixAutomaton(templates)
    holds = lambda t, run: any(t[i : i + len(run)] == run for i in range(len(t) - len(run) + 1))
    for _ in range(60):
        words = rng.choices("abcd", weights=[9, 9, 9, 1], k=60)
        runs = {(i, j) for i in range(60) for j in range(i + 4, 61) if any(holds(t, words[i:j]) for t in templates)}
        longest = sorted((i, j) for i, j in runs if (i - 1, j) not in runs and (i, j + 1) not in runs)
        found = list(automaton.long_matches(words, 4))
        assert [(i, j) for i, j, _ in found] == longest
        assert all(holders == sum(1 << n for n, t in enumerate(templates) if holds(t, words[i:j])) for i, j, holders in found)


def test_licence_texts_are_told_by_their_places():
    """Repeated sentences are no licence, halves are, and related licences are told apart."""
    scan = LicenseScanner({}, TEMPLATES).scan
    assert scan("Permission is hereby granted, free of charge, to any person. " * 7)["labels"] == []
    for label, text in TEMPLATES.items():
        whole = scan(f"# some words\n{text}\nand more words")
        assert whole["labels"] == [label] and whole["score"] == 1 and [s["label"] for s in whole["spans"]] == [label]
    for label in ("mit", "bsd", "isc"):
        words = TEMPLATES[label].split()
        for half in (words[: len(words) // 2], words[len(words) // 2 :]):
            assert label in scan(" ".join(half))["labels"]


@pytest.mark.parametrize("n", [5, 22, 130, 260])
def test_small_tables_give_all_neighbours_asked_for(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 8))
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    counts = {r.query_id: r["count"] for r in nearest_neighbours(rows, F.lit(True)).groupBy("query_id").count().collect()}
    assert counts == dict.fromkeys(range(n), min(20, n - 1))
