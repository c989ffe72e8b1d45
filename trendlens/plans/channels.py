"""How channels copy each other, build up to a hit, spread and change."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.columns import trending_day
from trendlens.operators.ranking import top_k
from trendlens.plans.activity import utc_date
from trendlens.plans.dashboards import known_videos, video_daily_gains
from trendlens.plans.forest import spanning_forest
from trendlens.session import materialize


def _shared_titles(uploads: DataFrame, min_shared: int) -> DataFrame:
    """Pairs of channels with at least ``min_shared`` common titles, and which one copied the other's first.

    Channels meet only at titles that leave enough more common ones to share:
    a title that everybody uses brings no two channels together by itself.
    """
    known = uploads.dropna(subset=["channel_title", "title", "published_at"])
    titles = known.groupBy("channel_title", F.lower("title").alias("title")).agg(F.min("published_at").alias("since"))
    titles = materialize(titles, "channel-titles")
    holders = titles.groupBy("title").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    meeting = titles.select("channel_title", "title").join(holders, "title")
    if min_shared > 1:
        commonest = top_k(meeting, "holders", min_shared - 1, tie=["title"], per=["channel_title"])
        meeting = meeting.join(commonest, ["channel_title", "title"], "left_anti")
    side = lambda name: meeting.select("title", F.col("channel_title").alias(name))
    pairs = side("a").join(side("b"), "title").where("a < b").select("a", "b").distinct()
    held = lambda name: titles.select(F.col("channel_title").alias(name), "title", F.col("since").alias(f"since_{name}"))
    common = pairs.join(held("a"), "a").join(held("b"), ["b", "title"])
    copied = F.struct(
        F.greatest("since_a", "since_b").alias("copied_at"), F.least("since_a", "since_b").alias("first_at"), "title",
        F.when(F.col("since_a") > F.col("since_b"), F.col("a")).otherwise(F.col("b")).alias("copier"),
        F.when(F.col("since_a") > F.col("since_b"), F.col("b")).otherwise(F.col("a")).alias("copied_from"),
    )
    found = common.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared"), F.min(copied).alias("copy"))
    return found.where(F.col("n_shared") >= min_shared).select("a", "b", "n_shared", "copy.copied_at", "copy.first_at", "copy.copier", "copy.copied_from")


def reupload_origin(uploads: DataFrame, min_shared: int = 3) -> DataFrame:
    """How each group of channels with the same videos grew: one row per channel that joined, with whom it copied first.

    Channels are linked if they share ``min_shared`` titles in any case. A link
    counts from its first copy, and only if earlier ones don't connect its channels.
    """
    kept, groups = spanning_forest(_shared_titles(uploads, min_shared), ["copied_at", "first_at", "copier", "copied_from"])
    return kept.join(groups, F.col("copier") == F.col("node")).select("copier", "copied_from", "copied_at", "n_shared", F.col("tree").alias("channel_group"))


def upload_before_trend(videos: DataFrame, uploads: DataFrame) -> DataFrame:
    """Each video's first trending day with its channel's latest upload before that day.

    Uploads and first days are reduced to one row per channel and day before they
    meet, so that a large channel is no large group.
    """
    first = known_videos(videos).where("channel_title is not null and day is not null").groupBy("video_id", "channel_title").agg(F.min("day").alias("first_day"))
    latest = F.struct(F.max("published_at").alias("uploaded_at"), F.min_by("video_id", F.struct(-F.unix_micros("published_at"), "video_id")).alias("upload_id"))
    by_day = uploads.where("channel_title is not null and published_at is not null").groupBy("channel_title", utc_date("published_at").alias("day")).agg(latest.alias("upload"))
    asked = first.select("channel_title", F.col("first_day").alias("day")).distinct()
    events = by_day.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # A day's own uploads come after its start, so they only count for later days.
    before = Window.partitionBy("channel_title").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("day", F.unix_date("day")).withColumn("found", F.last("upload", ignorenulls=True).over(before)).where("asked")
    found = found.select("channel_title", F.date_from_unix_date("day").alias("first_day"), "found.upload_id", "found.uploaded_at")
    days = F.datediff("first_day", utc_date("uploaded_at")).cast("long")
    return first.join(found, ["channel_title", "first_day"]).select("video_id", "channel_title", "first_day", "upload_id", "uploaded_at", days.alias("days_since_upload"))


def channel_peak_overlap(videos: DataFrame) -> DataFrame:
    """The most videos that each channel had on the charts on one day, and the first stretch of days with that many."""
    rows = known_videos(videos).where("channel_title is not null and day is not null")
    daily = rows.select("channel_title", "day", "video_id").distinct().groupBy("channel_title", "day").agg(F.count(F.lit(1)).alias("n"))
    channel = Window.partitionBy("channel_title")
    top = daily.withColumn("peak", F.max("n").over(channel)).where("n = peak")
    stretch = F.date_sub("day", F.row_number().over(channel.orderBy("day")))
    runs = top.withColumn("stretch", stretch).groupBy("channel_title", "peak", "stretch").agg(F.min("day").alias("start"), F.max("day").alias("end"))
    return runs.groupBy("channel_title", F.col("peak").alias("peak_videos")).agg(F.min("start").alias("peak_start"), F.min_by("end", "start").alias("peak_end"))


def level_shifts(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where to cut a series into segments of ``least`` values or more, so that squared deviations plus cuts cost least."""
    n = len(values)
    if n < 2 * least:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    best, last = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -penalty
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cost = best[start] + np.maximum(spread, 0) + penalty
        last[end] = int(np.argmin(cost))  # the first one, hence the whole series if that is as good
        best[end] = cost[last[end]]
    cuts, at = [], last[n]
    while at:
        cuts.append(int(at))
        at = last[at]
    return cuts[::-1]


def channel_gain_shifts(videos: DataFrame, least_days: int = 7, weight: float = 3.0) -> DataFrame:
    """Days on which a channel's daily gain in views moves to a lasting new level.

    Levels are means of ln(1 + gain) over at least ``least_days`` days. A new one
    must explain more than ``weight`` times the usual change from day to day,
    times the logarithm of the number of days.
    """
    gains = video_daily_gains(videos).where("views_gained is not null").groupBy("video_id", "day").agg(F.sum("views_gained").alias("gain"))
    owners = known_videos(videos).groupBy("video_id").agg(F.min("channel_title").alias("channel_title")).where("channel_title is not null")
    series = gains.join(owners, "video_id").groupBy("channel_title", "day").agg(F.log1p(F.greatest(F.sum("gain"), F.lit(0))).alias("level"))

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        y = days.level.to_numpy()
        usual = np.mean(np.diff(y) ** 2) / 2 if len(y) > 1 else 0.0
        cuts = level_shifts(y, least_days, weight * usual * np.log(len(y)))
        means = [part.mean() for part in np.split(y, cuts)]
        return pd.DataFrame({"channel_title": days.channel_title[cuts], "day": days.day[cuts], "level_before": means[:-1], "level_after": means[1:]})

    return series.groupBy("channel_title").applyInPandas(shifts, "channel_title string, day date, level_before double, level_after double")


def channel_category_paths(videos: DataFrame, min_channels: int = 3, one_in: int = 1000) -> DataFrame:
    """Sequences of categories that many channels reach one after another, on different days.

    Paths grow by one category at a time, and only from paths that enough channels
    follow; a channel's place on a path is the day it reached the last category.
    """
    rows = videos.select("channel_title", "category_id", trending_day().alias("day")).dropna()
    reached = materialize(rows.groupBy("channel_title", "category_id").agg(F.min("day").alias("day")), "categories-reached")
    needed = max(min_channels, -(-reached.select("channel_title").distinct().count() // one_in))
    steps = reached.select("channel_title", F.col("category_id").alias("next"), F.col("day").alias("next_day"))
    places = reached.select("channel_title", "day", F.array("category_id").alias("path"))
    found = None
    while True:
        longer = places.join(steps, "channel_title").where("next_day > day").select("channel_title", F.col("next_day").alias("day"), F.array_append("path", F.col("next")).alias("path"))
        longer = materialize(longer, "category-paths")
        common = materialize(longer.groupBy("path").agg(F.count(F.lit(1)).alias("n_channels")).where(F.col("n_channels") >= needed), "common-paths")
        found = common if found is None else found.union(common)
        if not common.limit(1).count():
            break
        places = longer.join(common, "path", "left_semi")
    return found.select(F.array_join(F.col("path").cast("array<string>"), ">").alias("path"), F.size("path").cast("long").alias("n_categories"), "n_channels")


def next_country(videos: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` countries where each channel is likeliest to trend next, for channels seen in two or more.

    The last country that a channel with three or more reached is left out of
    all counts, so that suggestions can be judged by it. A country's chance is
    the share of channels there among those that were seen where this channel
    was, averaged over its countries and drawn towards the country's overall share.
    """
    rows = videos.select("channel_title", "country", trending_day().alias("day")).dropna()
    reached = rows.groupBy("channel_title", "country").agg(F.min("day").alias("day"))
    channels = reached.groupBy("channel_title").agg(F.array_sort(F.collect_list(F.struct("day", "country"))).alias("path"))
    judged = F.size("path") >= 3
    seen = F.transform(F.when(judged, F.slice("path", 1, F.size("path") - 1)).otherwise(F.col("path")), lambda p: p.country)
    channels = materialize(channels.select("channel_title", judged.alias("judged"), seen.alias("seen")), "countries-seen")
    sizes = channels.select(F.explode("seen").alias("country")).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    total = channels.count()
    both = channels.select(F.explode("seen").alias("has"), "seen").select("has", F.explode("seen").alias("country")).groupBy("has", "country").agg(F.count(F.lit(1)).alias("both"))
    everywhere = F.array(*[F.struct(F.lit(r.country).alias("country"), F.lit(r.n).alias("n")) for r in sizes.collect()])  # one entry per country
    grid = sizes.select(F.col("country").alias("has"), F.col("n").alias("held"), F.explode(everywhere).alias("at")).select("has", "held", "at.*")
    grid = grid.join(both, ["has", "country"], "left")
    share = F.col("n") / F.lit(max(total, 1))
    chances = materialize(grid.select("has", "country", ((F.coalesce("both", F.lit(0)) + 20 * share) / (F.col("held") + 20)).alias("chance")), "country-chances")
    asked = channels.where("judged").select("channel_title", "seen", F.explode("seen").alias("has"))
    scored = asked.join(chances, "has").where(~F.array_contains("seen", F.col("country"))).groupBy("channel_title", "country").agg(F.avg("chance").alias("chance"))
    return top_k(scored, "chance", k, tie=["country"], per=["channel_title"], number="rank_no").select("channel_title", "rank_no", "country")


def _shortened(name: str) -> Column:
    places = F.sequence(F.lit(1), F.length(name))
    return F.transform(places, lambda i: F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.length(name))))


def impostor_channels(tables: list[DataFrame], least_letters: int = 8, errors: int = 2) -> DataFrame:
    """Pairs of channel names that at most ``errors`` inserted, deleted or replaced characters tell apart.

    Names that are so near become equal once each has lost at most ``errors``
    characters; only names that meet in such a shortened form are compared.
    """
    names = tables[0].select("channel_title")
    for table in tables[1:]:
        names = names.union(table.select("channel_title"))
    names = materialize(names.where(F.length("channel_title") >= least_letters).distinct(), "channel-names")
    forms = level = names.select(F.col("channel_title").alias("name"), F.col("channel_title").alias("form"))
    for _ in range(errors):
        level = level.select("name", F.explode(F.array_distinct(_shortened("form"))).alias("form")).distinct()
        forms = forms.union(level)
    forms = materialize(forms.select("name", F.xxhash64("form").alias("form")), "shortened-names")
    side = lambda name: forms.select(F.col("name").alias(name), "form")
    pairs = side("channel_a").join(side("channel_b"), "form").where("channel_a < channel_b").select("channel_a", "channel_b").distinct()
    return pairs.withColumn("distance", F.levenshtein("channel_a", "channel_b").cast("long")).where(F.col("distance") <= errors)
