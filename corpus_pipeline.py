"""From raw documents to token ids for model training.

Toxic texts go, then exact and near copies; the rest is mixed to the sources'
target weights and tokenised. Each stage takes ``(spark, docs, folder)``, works
on all that the stage before it kept, and returns the columns of ``docs``,
except for the last one.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.byte_bpe import encode_texts
from trendlens.llm.exact_dedup import exact_duplicates
from trendlens.llm.jaccard_join import similar_documents
from trendlens.llm.mixing import mix_sources
from trendlens.llm.queries import TOXIC_FROM, table, toxicity_lexicon
from trendlens.llm.toxicity import toxicity
from trendlens.session import materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with a ``row`` of its own: a doc_id can repeat or be null.

    A row's number is that of its file and its place in it, so ``docs`` must be a
    table as it was read. Rows that come from no file are written first.
    """
    try:
        place = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = materialize(docs, "documents")
        place = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), place["file_path"].alias("path"), place["row_index"].alias("place"))
    files = rows.select("path").distinct().select("path", F.row_number().over(Window.orderBy("path")).cast("long").alias("file"))
    return rows.join(F.broadcast(materialize(files, "document-files")), "path").select("doc", (F.shiftleft("file", 40) + F.col("place")).alias("row"))


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is in ``kept`` (row), which is too long to broadcast."""
    return rows.join(kept.hint("merge"), "row", "left_semi").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold; the lexicon is learned from the folder's labels."""
    return docs.where(toxicity(docs["text"], toxicity_lexicon(spark, folder)) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each text, one with the largest doc_id."""
    rows = _numbered(docs)
    copies = exact_duplicates(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    return _only(rows, copies.where("kept").select("doc_id.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of similar texts, one with the smallest doc_id."""
    rows = _numbered(docs)
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")).alias("first")
    return _only(rows, rows.join(groups.hint("merge"), "row").groupBy("component_id").agg(first).select("first.row"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each row as often as the mix takes it: not at all, once or repeatedly; in order of output shard and place in it."""
    rows = _numbered(docs)
    mixed = mix_sources(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source", F.xxhash64("doc.doc_id", "doc.text").alias("order")), order="order")
    dealt = rows.join(mixed.select(F.col("doc_id").alias("row"), F.explode("places").alias("place")), "row")
    return dealt.repartitionByRange("place", "row").sortWithinPartitions("place", "row").select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each row's text."""
    return encode_texts(docs, outputs=("token_ids",))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
