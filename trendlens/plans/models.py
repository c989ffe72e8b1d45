"""Learning on the feed: category from text, next-day views, keyword topics.

Everything is expressed as joins and aggregations (or Spark ML stages), so
training and scoring scale with the data like any other job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.columns import keyword_list, trending_day
from trendlens.operators.ranking import top_k
from trendlens.session import materialize

JUNK_VIDEO_ID = "#NAME?"
# Words of a title: runs of letters and digits in any script.
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def video_labels(videos: DataFrame) -> DataFrame:
    """Each real video's label: its most frequent non-NULL category (ties: smallest)."""
    rows = videos.where(F.col("video_id").isNotNull() & (F.col("video_id") != JUNK_VIDEO_ID)
                        & F.col("category_id").isNotNull())
    counts = rows.groupBy("video_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    best = top_k(counts, "n", 1, tie=["category_id"], per=["video_id"])
    return best.select("video_id", F.col("category_id").alias("label"))


def is_test_video(video_id: Column) -> Column:
    """Held-out videos: ids ending in 'A' or 'E'."""
    return video_id.endswith("A") | video_id.endswith("E")


def video_tokens(videos: DataFrame) -> DataFrame:
    """Distinct text features per video: lower-cased title words, keywords and keyword words."""
    rows = videos.where(F.col("video_id").isNotNull() & (F.col("video_id") != JUNK_VIDEO_ID)).select(
        "video_id", "title", "tags")
    # A video has a row for each day and country, mostly with the same texts: each is cut once.
    title_words = rows.select("video_id", "title").distinct().select(
        "video_id", F.explode(F.split(F.lower("title"), WORD_SPLIT)).alias("token"))
    kw = rows.select("video_id", "tags").distinct().select("video_id", F.explode(keyword_list("tags")).alias("kw"))
    keyword_tokens = kw.select("video_id", F.concat(F.lit("#"), F.lower(F.trim("kw"))).alias("token"))
    keyword_words = kw.select("video_id", F.explode(F.split(F.lower("kw"), WORD_SPLIT)).alias("token"))
    tokens = title_words.unionByName(keyword_tokens).unionByName(keyword_words)
    return tokens.where((F.col("token") != "") & (F.col("token") != "#")).distinct()


def category_classifier(videos: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Predict held-out videos' categories with multinomial naive Bayes over text tokens.

    Training counts, per category, how many training videos carry each token.
    A test video's score for category c is log P(c) + |T| log(a / (N_c + aV))
    plus, for each of its tokens seen with c, log((n_tc + a) / a), where T
    are its tokens known to training, N_c the token total of c, V the
    vocabulary size and a the smoothing. Only (video, category) pairs that
    share a token are scored; a video sharing none gets the most common
    training label. Returns ``video_id, predicted_category_id, label``.
    """
    labels = materialize(video_labels(videos), "video-labels")
    tokens = materialize(video_tokens(videos), "video-tokens")
    labelled = tokens.join(labels, "video_id")
    train = labelled.where(~is_test_video(F.col("video_id")))
    test_labels = labels.where(is_test_video(F.col("video_id")))

    token_counts = train.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n_tc"))
    vocab = train.select("token").distinct().count()
    class_sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("N_c"))
    priors = labels.where(~is_test_video(F.col("video_id"))).groupBy("label").agg(
        F.count(F.lit(1)).alias("videos"))
    total_videos = priors.agg(F.sum("videos")).first()[0] or 0
    classes = priors.join(class_sizes, "label", "left").select(
        "label",
        (F.log(F.col("videos")) - F.log(F.lit(float(max(total_videos, 1))))).alias("log_prior"),
        F.coalesce("N_c", F.lit(0)).alias("N_c"),
    )
    majority = priors.orderBy(F.col("videos").desc(), F.col("label").asc()).first()
    fallback = majority["label"] if majority else None

    a = float(smoothing)
    known = tokens.join(test_labels.select("video_id"), "video_id").join(
        token_counts.select("token").distinct(), "token")
    sizes = known.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_tokens"))
    evidence = known.join(token_counts, "token").groupBy("video_id", "label").agg(
        F.sum(F.log((F.col("n_tc") + F.lit(a)) / F.lit(a))).alias("evidence"))
    scored = evidence.join(sizes, "video_id").join(classes, "label").select(
        "video_id", "label",
        (F.col("log_prior") + F.col("n_tokens") * F.log(F.lit(a) / (F.col("N_c") + F.lit(a * vocab)))
         + F.col("evidence")).alias("score"),
    )
    best = top_k(scored, "score", 1, tie=["label"], per=["video_id"]).select(
        "video_id", F.col("label").alias("predicted_category_id"))
    out = test_labels.join(best, "video_id", "left").select(
        "video_id",
        F.coalesce("predicted_category_id", F.lit(fallback).cast("long")).alias("predicted_category_id"),
        "label",
    )
    return out


def classifier_accuracy(predictions: DataFrame) -> tuple[float, float]:
    """(accuracy, accuracy of always predicting the most common label) on the held-out videos."""
    row = predictions.agg(F.avg((F.col("predicted_category_id") == F.col("label")).cast("double"))).first()
    top = predictions.groupBy("label").count().orderBy(F.col("count").desc()).first()
    n = predictions.count()
    return (row[0] or 0.0), (top["count"] / n if n else 0.0)


def next_day_views(videos: DataFrame) -> DataFrame:
    """Forecast, on each of a video's trending days, its views on its next trending day.

    Per (country, video, day) the highest count is taken, and a row's age
    is its position among the video's trending days. Views are cumulative and
    their daily increase shrinks as a video ages, so the model has two
    parameters per age, each a median over all videos (a quantile sketch per
    age):

    * on a video's first day, the ratio of the next to the first day's views;
    * later, the ratio of the next increase to the latest one per day, applied
      to the latter.

    The parameters are fitted on training videos only; ``held_out`` marks
    the videos kept out of fitting (ids ending in 'A' or 'E'), on which the
    forecast can be scored fairly. Ages that no training video reached are
    forecast to stay as they are. ``next_day`` and ``actual_views`` tell what
    came; both are NULL on a video's last trending day.
    """
    daily = videos.where(F.col("video_id") != JUNK_VIDEO_ID).select(
        "country", "video_id", trending_day().alias("day"), "views").where(
        F.col("day").isNotNull() & F.col("views").isNotNull())
    daily = daily.groupBy("country", "video_id", "day").agg(F.max("views").alias("views"))
    w = Window.partitionBy("country", "video_id").orderBy("day")
    daily = daily.select(
        "*",
        F.row_number().over(w).alias("age"),
        F.lag("day").over(w).alias("prev_day"),
        F.lag("views").over(w).alias("prev_views"),
        F.lead("day").over(w).alias("next_day"),
        F.lead("views").over(w).alias("next_views"),
    )
    increase = F.greatest(F.col("views") - F.col("prev_views"), F.lit(0)) / F.datediff("day", "prev_day")
    daily = daily.withColumn("increase", F.when(F.col("prev_day").isNotNull(), increase))
    growth = F.when((F.col("age") == 1) & (F.col("views") > 0), F.col("next_views") / F.col("views"))
    damping = F.when(F.col("increase") > 0, (F.col("next_views") - F.col("views")) / F.col("increase"))
    params = daily.where(~is_test_video(F.col("video_id"))).groupBy("age").agg(
        F.percentile_approx(growth, 0.5, 1000).alias("growth"),
        F.percentile_approx(damping, 0.5, 1000).alias("damping"),
    )
    model = daily.join(params, "age", "left")
    first_day = F.col("views") * F.greatest(F.coalesce("growth", F.lit(1.0)), F.lit(1.0))
    later = F.col("views") + F.greatest(F.coalesce("damping", F.lit(0.0)), F.lit(0.0)) * F.col("increase")
    return model.select(
        "country", "video_id", "day", "views",
        F.round(F.when(F.col("age") == 1, first_day).otherwise(later)).cast("long").alias("forecast_views"),
        "next_day",
        F.col("next_views").alias("actual_views"),
        is_test_video(F.col("video_id")).alias("held_out"),
    )


def keyword_topics(videos: DataFrame, k: int = 20, dims: int = 256, seed: int = 7) -> DataFrame:
    """Cluster keywords into ``k`` topics by the channels whose videos use them.

    Each keyword becomes a vector of distinct-video counts per channel,
    hashed into ``dims`` dimensions (so a keyword's vector has a fixed size
    however many channels use it) and scaled to unit length; Spark ML's
    k-means groups the vectors, into at most as many topics as there are
    keywords. Output: ``tag, topic, n_videos, top_channel``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.linalg import Vectors, VectorUDT

    texts = videos.where(F.col("video_id").isNotNull()).select("channel_title", "video_id", "tags").distinct()
    kw = materialize(texts.select("channel_title", "video_id", F.explode(keyword_list("tags")).alias("tag")).where(
        F.col("tag") != "").distinct(), "keyword-videos")
    per_channel = kw.groupBy("tag", "channel_title").agg(F.count(F.lit(1)).alias("n"))
    sizes = kw.groupBy("tag").agg(F.countDistinct("video_id").alias("n_videos"))
    top_channel = top_k(per_channel, "n", 1, tie=["channel_title"], per=["tag"]).select(
        "tag", F.col("channel_title").alias("top_channel"))
    bucket = F.pmod(F.xxhash64(F.coalesce("channel_title", F.lit(""))), F.lit(dims)).cast("int")
    cells = per_channel.groupBy("tag", bucket.alias("b")).agg(F.sum("n").cast("double").alias("v"))
    # Most keywords have few channels, so only the dimensions that they use are kept.
    sparse = F.udf(lambda places, values: Vectors.sparse(dims, places, values), VectorUDT())
    used = cells.groupBy("tag").agg(F.array_sort(F.collect_list(F.struct("b", "v"))).alias("cells"))
    features = Normalizer(inputCol="raw", outputCol="features").transform(
        used.select("tag", sparse("cells.b", "cells.v").alias("raw")))
    features = materialize(features.select("tag", "features"), "keyword-vectors")
    topics = features.limit(k).count()
    if topics < 2:  # k-means needs two clusters at least
        clustered = features.select("tag", F.lit(0).alias("topic"))
    else:
        model = KMeans(k=topics, seed=seed, featuresCol="features", predictionCol="topic").fit(features)
        clustered = model.transform(features).select("tag", "topic")
    return sizes.join(clustered, "tag", "left").join(top_channel, "tag", "left").select(
        "tag", "topic", "n_videos", "top_channel")
