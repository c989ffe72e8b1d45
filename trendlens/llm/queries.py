"""Ready-made jobs over the corpus tables of a folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.batches import labelled_sample
from trendlens.llm.byte_bpe import encode_texts
from trendlens.llm.exact_dedup import exact_duplicates
from trendlens.llm.jaccard_join import similar_documents
from trendlens.llm.language_id import fit_languages, language
from trendlens.llm.licenses import scan_licenses
from trendlens.llm.line_dedup import repeated_passages
from trendlens.llm.mixing import mix_sources
from trendlens.llm.neighbours import nearest_neighbours
from trendlens.llm.periodic_runs import periodic_runs
from trendlens.llm.quality import AdditiveModel, fit_quality, quality
from trendlens.llm.toxicity import SAMPLE_ROWS, Lexicon, fit_lexicon, toxicity
from trendlens.llm.warc import read_archives, write_archives
from trendlens.llm.whitening import fit_whitening, steps_of, whiten
from trendlens.session import materialize, work_folder

TOXIC_FROM = 0.3
GOOD_FROM = 0.3
#: Labelled texts that the quality model is fitted on, at most.
QUALITY_ROWS = 20_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_duplicates(table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's target and the words the mix takes from it."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"), "places")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    encoded = encode_texts(table(spark, folder, "documents"), outputs=("token_ids", "decoded"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document, from its id's text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def toxicity_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The lexicon learned from the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(fold_of("doc_id", 4) != 2)
    sample = labelled_sample(table(spark, folder, "documents"), labels, SAMPLE_ROWS)
    return fit_lexicon(materialize(sample, "labelled-texts"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out for judging it."""
    scored = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        toxicity(F.col("text"), toxicity_lexicon(spark, folder)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a fifth of the documents is held out from learning."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.fits")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and the licence texts that it holds."""
    found = table(spark, folder, "documents").select("doc_id", scan_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
    joined = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined)


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that an earlier document already has."""
    return repeated_passages(table(spark, folder, "documents"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share at least 85 % of their four-word shingles."""
    return similar_documents(table(spark, folder, "documents"), words=4, percent=85)


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list their records."""
    archives = work_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives)
    records = read_archives(spark, archives).where("record_id is not null")
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def quality_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """The model learned from the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(fold_of("doc_id", 5) != 0)
    return fit_quality(labelled_sample(table(spark, folder, "documents"), labels, QUALITY_ROWS))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; a fifth of the labels is held out for judging it."""
    scored = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        quality(F.col("text"), quality_model(spark, folder)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading whitened components, with the share of variance that each explains.

    Without two different vectors there is no component and so no row.
    """
    vectors = steps_of(table(spark, folder, "embeddings"))
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(v)) for v in model.explained))
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def describe_runs(documents: DataFrame) -> DataFrame:
    """How periodic each document is: its number of runs, the one with most repeats, and digests of all runs and of the collapsed text."""
    more = lambda run, best: run.length * best.period > best.length * run.period
    best = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    found = periodic_runs(documents).withColumn("best", F.when(F.size("runs") > 0, best))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
