"""Deduplication, grouping, mixing and passages against plain-Python versions on small made-up texts."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm.exact_dedup import exact_duplicates
from trendlens.llm.jaccard_join import link_region, regions_of, shingle_sets, similar_documents
from trendlens.llm.line_dedup import repeated_passages, without_passages
from trendlens.llm.mixing import mix_sources

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, kept string, size string, root string"


def frame(spark, texts, sources=itertools.repeat("s")):
    """Documents with columns whose names the functions also use."""
    return spark.createDataFrame([(i, t, s, "x", "y", None) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, empty, null and long ones."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 80, 900]))) for _ in range(30)]
    edited = []
    for text in base:
        parts = text.split()
        for edits in (1, 2, 6):
            copy = list(parts)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            edited.append(" ".join(copy))
    return [*base, *edited, *base[:9], base[3].upper(), "", "", None, " \t ", "Ä ä", "ä ä"]


@pytest.mark.parametrize("naming", [{}, {"block_bytes": 16, "bucket_bits": 3}])
def test_exact_duplicates(spark, texts, naming):
    got = {r.doc_id: r for r in exact_duplicates(frame(spark, texts), **naming).collect()}
    normal = [(t or "").translate(LOWER) for t in texts]
    assert len(got) == len(texts)
    for i, text in enumerate(normal):
        same = [j for j, other in enumerate(normal) if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), max(same) == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def brute_groups(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


@pytest.mark.parametrize(("words", "percent", "region"), [(5, 80, 1_000_000), (2, 50, 600)])
def test_similar_documents(spark, texts, words, percent, region):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts), words, percent, region).collect()}
    assert [got[i] for i in range(len(texts))] == brute_groups(texts, words, percent)


def test_region_links_join_chains():
    """Sets in a chain of similar neighbours end up together, whatever their order."""
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in range(0, 60, 2)] + [np.arange(500, 520, dtype=np.uint64)]
    random.Random(1).shuffle(sets)
    links = link_region(sets, 80)
    assert len(links) == 29 and all(len(np.intersect1d(sets[a], sets[b])) >= 18 for a, b in links)


def test_shingles_of_one_text_do_not_depend_on_its_neighbours():
    one, = shingle_sets(["A b  c\nd e"], 3)
    assert (shingle_sets(["x y", "a B c d e", None], 3)[1] == one).all() and len(one) == 3


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)]
    docs = frame(spark, [" ".join(["w"] * rng.randrange(40)) or None for _ in sources], sources)
    rows = mix_sources(docs, shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(600))
    by_source = defaultdict(list)
    for r in rows:
        by_source[sources[r.doc_id]].append(r)
    total = sum(r["size"] for r in rows)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(total)
    for own in by_source.values():
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r["size"] * len(r.places) for r in own) - own[0].target) <= 40
    shards = [p.shard for r in rows for p in r.places]
    assert set(shards) == set(range(5)) and max(len(r.places) for r in rows) <= 3
    assert sorted(map(str, mix_sources(docs, shards=5).collect())) == sorted(map(str, rows))


def test_repeated_passages(spark):
    passage = " ".join(f"This is sentence number {i} of the shared part." for i in range(8))
    texts = [f"Some own words come first here. {passage} And an end.", "Nothing to see in this text.\n" * 9, f"Other words. {passage}\nMore.", None, ""]
    docs = frame(spark, texts)
    found = repeated_passages(docs)
    lines, row = sorted(found.collect(), key=lambda r: r.doc_id)
    assert lines == (1, 29, 29 * 9 - 1, 48, [1])
    assert row.doc_id == 2 and row.first_docs == [0] and texts[2][row.start : row.end] in passage and row.n_words == 72
    left = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert left[0] == texts[0] and left[1] == texts[1][:29] + "\n" and left[3] is None and left[2] == texts[2][: row.start] + texts[2][row.end :]


def test_passages_are_found_at_any_word(spark):
    """Made-up passages without sentence ends, put at random words, are cut at their true edges; so are short lines."""
    rng = random.Random(6)
    own = lambda n: [f"o{rng.randrange(10**9)}" for _ in range(n)]
    texts, expected = [], {}
    for i in range(0, 80, 2):
        passage = " ".join(own(rng.choice([25, 51, 60])))
        for doc in (i, i + 1):
            head = " ".join(own(rng.randrange(1, 40)))
            texts.append(f"{head} {passage} {' '.join(own(30))}")
        expected[i + 1] = (len(head) + 1, len(head) + 1 + len(passage), len(passage.split()), [i])
    line = " ".join(own(8))
    texts += [f"{own(1)[0]}\n{line}\nend", f"{line}\n{own(1)[0]}"]
    expected[81] = (0, len(line), 8, [80])
    found = repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.start, r.end, r.n_words, r.first_docs) for r in found} == expected and len(found) == len(expected)


def test_passages_equal_brute_force(spark):
    """Made-up texts without sentence ends, put together from common parts: every word of a run that stood earlier goes, and no other."""
    rng = random.Random(8)
    parts = [[f"p{i}w{rng.randrange(50)}" for _ in range(rng.choice([6, 20, 30, 70]))] for i in range(12)]
    texts = [[w for _ in range(rng.randrange(1, 6)) for w in (*rng.choice(parts), f"o{rng.randrange(10**9)}")] for _ in range(60)]
    seen, expected = set(), set()
    for doc, words in enumerate(texts):
        for i in range(len(words) - 24):
            run = tuple(words[i : i + 25])
            expected |= {(doc, k) for k in range(i, i + 25)} if run in seen else set()
            seen.add(run)
    found = set()
    for r in repeated_passages(frame(spark, [" ".join(words) for words in texts])).collect():
        first = " ".join(texts[r.doc_id])[: r.start].count(" ")
        found |= {(r.doc_id, k) for k in range(first, first + r.n_words)}
    assert found == expected and expected


def test_empty_tables(spark):
    none = frame(spark, ["a"]).where(F.lit(False))
    for result in (exact_duplicates(none), similar_documents(none), mix_sources(none), repeated_passages(none)):
        assert result.count() == 0


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_similar_sets_agree_in_regions(percent):
    """Made-up pairs that are just similar enough share as many regions as promised, in a window of both."""
    rng = np.random.default_rng(percent)
    for _ in range(300):
        common = int(rng.integers(1, 120))
        spare = common * 100 // percent - common
        own = int(rng.integers(0, spare + 1))
        numbers = rng.integers(0, 1 << 63, common + spare, np.uint64)
        pair = [np.unique(numbers[: common + own]), np.unique(np.append(numbers[:common], numbers[common + own :]))]
        if spare == 0:
            continue
        owner, shared, regions, bounds = regions_of(pair, percent)
        sets = [(o, n, set(regions[a:b])) for o, n, a, b in zip(owner, shared, bounds, bounds[1:])]
        assert any(len(a & b) >= max(1, min(n, m)) for o, n, a in sets for p, m, b in sets if o == 0 and p == 1)
