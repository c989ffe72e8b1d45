"""The stages from documents to tokens on rows whose doc_id repeats or is null."""

import re
from collections import Counter
from functools import partial

import corpus_pipeline as pipeline
from trendlens.llm import components, jaccard_join
from trendlens.session import materialize

SCHEMA = "doc_id long, text string, source string, row string"


def text(name, words=60):
    return " ".join(f"{name}{i}" for i in range(words))


def test_copies_leave_one_row_of_each_text(spark):
    rows = [(1, "a"), (1, "a"), (1, "A"), (2, "b"), (2, "c"), (3, "b"), (None, "d"), (None, "d"), (None, "e"), (4, "e")]
    docs = spark.createDataFrame([(i, text(t), "s", "x") for i, t in rows], SCHEMA)
    left = pipeline.drop_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text[0].lower()) for r in left.collect()) == Counter([(1, "a"), (2, "c"), (3, "b"), (None, "d"), (4, "e")])


def test_near_copies_leave_one_row_of_each_group(spark):
    rows = [(5, text("a")), (4, text("a") + " end"), (4, text("b")), (None, text("a") + " stop"), (None, text("c")), (None, text("c") + " end")]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA)
    left = pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text[0]) for r in left) == Counter([(4, "a"), (4, "b"), (None, "c")])


def test_near_copies_broadcast_only_the_list_of_files(spark, monkeypatch):
    """Tables with a row for each document or link would fill the driver's memory."""
    plans = []

    def planned(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    for module in (pipeline, jaccard_join, components):
        monkeypatch.setattr(module, "materialize", planned)
    monkeypatch.setattr(pipeline, "similar_documents", partial(jaccard_join.similar_documents, region_shingles=100))  # groups of several blocks
    docs = spark.createDataFrame([(i, text("a") + f" end{i}", "s", "x") for i in range(20)], SCHEMA)
    left = planned(pipeline.drop_near_copies(spark, docs, ""), "left")
    assert left.count() == 1
    joins = [j for plan in plans for j in re.findall(r"(\w+Join) \[(\w+)#", plan)]
    assert {key for join, key in joins if join == "BroadcastHashJoin"} == {"path"}
    assert {"digest", "region", "root", "row"} <= {key for join, key in joins if join == "SortMergeJoin"}


def test_mix_takes_rows_not_ids(spark):
    """One source is taken whole and once, so every row comes back once."""
    rows = [(7, text("a")), (7, text("a")), (7, text("b")), (None, text("c")), (None, text("d")), (8, text("e"))]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA)
    assert Counter((r.doc_id, r.text) for r in pipeline.mix(spark, docs, "").collect()) == Counter(rows)
