"""Runnable jobs: each takes a Spark session and a folder of Parquet tables.

A job reads the tables it needs from ``data_dir`` (``trending_rows``,
``video_categories``, ...) and returns the result as a DataFrame. Jobs that
write tables put them under the session's checkpoint folder unless a
folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import leaderboard as lb
from trendlens.plans import (
    activity,
    approx,
    associations,
    channels,
    dashboards,
    entities,
    graph,
    incremental,
    keywords,
    models,
    quality,
    reach,
    reports,
    similarity,
    suite,
)
from trendlens.session import work_folder
from trendlens.sources.trending import read_table, read_trending_rows


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return reports.build(read_trending_rows(spark, data_dir), name)


# --- the 25 leaderboards -------------------------------------------------------


def top_channel_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel with the most trending appearances worldwide."""
    return _report(spark, data_dir, "top_channel_global")


def top_channel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel with the most trending appearances in each country."""
    return _report(spark, data_dir, "top_channel_by_country")


def top_tag_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword with the most views summed over the rows that carry it."""
    return _report(spark, data_dir, "top_tag_by_views")


def video_likes_rank_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video ranked by total likes within each country."""
    return _report(spark, data_dir, "video_likes_rank_by_country")


def category_likes_rank_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category ranked by total likes within each country."""
    return _report(spark, data_dir, "category_likes_rank_by_country")


def video_likes_rank_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video ranked by total likes over all countries and days."""
    return _report(spark, data_dir, "video_likes_rank_global")


def category_likes_rank_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category ranked by total likes over all countries and days."""
    return _report(spark, data_dir, "category_likes_rank_global")


def top_channel_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel with the highest total engagement score."""
    return _report(spark, data_dir, "top_channel_by_score")


def top_video_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The video with the highest total engagement score."""
    return _report(spark, data_dir, "top_video_by_score")


def top_category_likes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most liked category in each country."""
    return _report(spark, data_dir, "top_category_likes_by_country")


def top_category_likes_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most liked category overall."""
    return _report(spark, data_dir, "top_category_likes_global")


def top_keyword_score_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring keyword in each country."""
    return _report(spark, data_dir, "top_keyword_score_by_country")


def keyword_score_ranking_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyword numbered by total score worldwide."""
    return _report(spark, data_dir, "keyword_score_ranking_global")


def top5_keywords_score_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring keywords in each country."""
    return _report(spark, data_dir, "top5_keywords_score_by_country")


def top5_keywords_score_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring keywords worldwide."""
    return _report(spark, data_dir, "top5_keywords_score_global")


def top5_keywords_likes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most liked keywords in each country."""
    return _report(spark, data_dir, "top5_keywords_likes_by_country")


def top5_keywords_likes_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most liked keywords worldwide."""
    return _report(spark, data_dir, "top5_keywords_likes_global")


def top5_keywords_dislikes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most disliked keywords in each country."""
    return _report(spark, data_dir, "top5_keywords_dislikes_by_country")


def top5_keywords_dislikes_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most disliked keywords worldwide."""
    return _report(spark, data_dir, "top5_keywords_dislikes_global")


def top_keyword_views_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most viewed keyword in each country."""
    return _report(spark, data_dir, "top_keyword_views_by_country")


def top_keyword_views_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most viewed keyword worldwide (the same answer as top_tag_by_views)."""
    return _report(spark, data_dir, "top_keyword_views_global")


def top_keyword_trending_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword occurring most often in each country."""
    return _report(spark, data_dir, "top_keyword_trending_by_country")


def top_keyword_trending_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword occurring most often worldwide."""
    return _report(spark, data_dir, "top_keyword_trending_global")


def daily_top_keyword_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most liked keyword per trending day and country, listed by day."""
    return _report(spark, data_dir, "daily_top_keyword_by_country")


def daily_top_keyword_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most liked keyword per trending day worldwide, listed by day."""
    return _report(spark, data_dir, "daily_top_keyword_global")


# --- keyword tables ----------------------------------------------------------------


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trending row with its four score components and total score."""
    return keywords.engagement_scores(read_trending_rows(spark, data_dir))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per keyword occurrence of every trending row."""
    return keywords.keyword_rows(read_trending_rows(spark, data_dir))


def keyword_totals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, occurrences, score, likes and dislikes per (country, keyword)."""
    return keywords.totals_by_country(read_trending_rows(spark, data_dir))


def keyword_totals_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, occurrences, score, likes and dislikes per keyword worldwide."""
    return keywords.totals_global(read_trending_rows(spark, data_dir))


def keyword_positions_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword's five totals and its position by each within its country."""
    return keywords.positions_by_country(read_trending_rows(spark, data_dir))


def keyword_score_ranking_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyword numbered by total score within its country."""
    return keywords.score_ranking_by_country(read_trending_rows(spark, data_dir))


def daily_keyword_likes_ranking_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyword ranked by likes per trending day and country."""
    return keywords.daily_likes_ranking_by_country(read_trending_rows(spark, data_dir))


# --- channels, videos, categories ---------------------------------------------------


def channel_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel ranked by total engagement score."""
    return entities.channel_score_ranking(read_trending_rows(spark, data_dir))


def video_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video ranked by total engagement score."""
    return entities.video_score_ranking(read_trending_rows(spark, data_dir))


def category_score_ranking_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category ranked by total engagement score within each country."""
    return entities.category_score_ranking_by_country(read_trending_rows(spark, data_dir))


def channel_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearance count of every channel in every country."""
    return entities.channel_counts(read_trending_rows(spark, data_dir))


def top_k_channels_by_country(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k busiest channels of each country (k defaults to 1)."""
    return entities.top_k_channels_by_country(read_trending_rows(spark, data_dir), k)


def channel_distinct_videos_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel with the most distinct trending videos in each country."""
    return entities.channel_distinct_videos_by_country(read_trending_rows(spark, data_dir))


def channel_distinct_videos_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel with the most distinct trending videos worldwide."""
    return entities.channel_distinct_videos_global(read_trending_rows(spark, data_dir))


def daily_top_video_views_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most viewed video per trending day and country."""
    return entities.daily_top_video_views_by_country(read_trending_rows(spark, data_dir))


def category_likes_rank_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category likes ranks per country with the published category names."""
    return entities.category_likes_rank_named(
        read_trending_rows(spark, data_dir), read_table(spark, data_dir, "video_categories"))


def leaderboard(spark: SparkSession, data_dir: str, entity: str = "tag", measure: str = "score",
                scope: str = "none", k: int | None = None, method: str = "number") -> DataFrame:
    """A general leaderboard; by default every keyword numbered by total score."""
    return lb.leaderboard(read_trending_rows(spark, data_dir), entity, measure, scope, k, method)


# --- calendar and activity ----------------------------------------------------------


def video_trending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and country: rows, days, first and last day, peak views."""
    return activity.video_trending_runs(read_trending_rows(spark, data_dir))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive trending days per video and country."""
    return activity.trending_streaks(read_trending_rows(spark, data_dir))


def days_to_first_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from publishing to first trending day per video and country."""
    return activity.days_to_first_trend(read_trending_rows(spark, data_dir))


def daily_country_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and country: rows, distinct videos, views and late deliveries."""
    return activity.daily_country_activity(read_trending_rows(spark, data_dir))


# --- quality ---------------------------------------------------------------------


def appearance_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances delivered more than once, exact repeats told from re-crawls."""
    return quality.appearance_duplicates(read_trending_rows(spark, data_dir))


def appearance_latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered row of every appearance."""
    return quality.appearance_latest_crawl(read_trending_rows(spark, data_dir))


def trending_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country data quality counts."""
    return quality.quality_profile(read_trending_rows(spark, data_dir))


# --- approximate statistics ------------------------------------------------------------


def approx_distinct_videos_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct videos per keyword and country."""
    return approx.distinct_videos_per_keyword(read_trending_rows(spark, data_dir))


def approx_distinct_channels_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct channels per country."""
    return approx.distinct_channels_by_country(read_trending_rows(spark, data_dir))


def approx_views_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of views per country."""
    return approx.views_quantiles_by_country(read_trending_rows(spark, data_dir))


def approx_heavy_hitter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords holding at least half a percent of all keyword occurrences."""
    return approx.heavy_hitter_keywords(read_trending_rows(spark, data_dir))


def approx_distinct_keywords_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keywords per trending day and country."""
    return approx.distinct_keywords_by_country_day(read_trending_rows(spark, data_dir))


# --- report families and Parquet outputs ---------------------------------------------


def channel_tag_like_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Busiest channels, most viewed tag and likes rankings; the first three written as Parquet."""
    out_dir = out_dir or work_folder(spark, "channel_tag_like_kpis")
    return suite.family_with_outputs(read_trending_rows(spark, data_dir), "channel_tag_like_kpis", out_dir,
                                     written=("top_channel_global", "top_channel_by_country", "top_tag_by_views"))


def engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row once, then the favourite channel, video, categories and keywords."""
    return suite.family_with_outputs(read_trending_rows(spark, data_dir), "engagement_kpis", "")


def keyword_reach_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most viewed and most frequent keyword per country and worldwide, from one aggregate."""
    return suite.family_with_outputs(read_trending_rows(spark, data_dir), "keyword_reach_kpis", "")


def daily_keyword_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most liked keyword per day, per country and worldwide."""
    return suite.family_with_outputs(read_trending_rows(spark, data_dir), "daily_keyword_kpis", "")


def report_parquet_overwrite(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write two reports in turn to one folder; the folder ends holding only the second."""
    return suite.overwrite_demo(read_trending_rows(spark, data_dir), path or work_folder(spark, "overwrite"))


def trending_partitioned_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The feed written partitioned by country and trending date, read back."""
    return suite.export_partitioned(read_trending_rows(spark, data_dir), path or work_folder(spark, "export"))


# --- incremental tables ---------------------------------------------------------------


def daily_ingest_append(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The feed appended into a table partitioned by ingest day, read back."""
    table_path = table_path or work_folder(spark, "ingest")
    feed = read_trending_rows(spark, data_dir)
    incremental.append_days(feed, table_path)
    return incremental.read_appended(spark, table_path, suite.FEED_WITH_COUNTRY)


def incremental_keyword_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-country keyword totals merged one ingest day at a time, restart-safe."""
    root = root or work_folder(spark, "keyword-totals")
    return incremental.incremental_keyword_totals(read_trending_rows(spark, data_dir), root)


def video_latest_stats_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest counters per video and country, upserted batch by batch."""
    root = root or work_folder(spark, "latest-stats")
    return incremental.video_latest_stats(read_trending_rows(spark, data_dir), root)


# --- keyword graph ------------------------------------------------------------------------


def keyword_cooccurrence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords grouped into connected clusters of the co-occurrence graph."""
    return graph.keyword_components(read_trending_rows(spark, data_dir))


def keyword_cooccurrence_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every keyword on the weighted co-occurrence graph."""
    return graph.keyword_pagerank(read_trending_rows(spark, data_dir))


# --- learning -----------------------------------------------------------------------------


def category_from_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of every held-out video, from titles and keywords."""
    return models.category_classifier(read_trending_rows(spark, data_dir)).select(
        "video_id", "predicted_category_id")


def next_day_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast views for the day after each trending day, with the actual value where known."""
    return models.next_day_views(read_trending_rows(spark, data_dir))


def keyword_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords clustered into topics by the channels whose videos use them."""
    return models.keyword_topics(read_trending_rows(spark, data_dir))


def keyword_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: first trending day, countries reached, and countries reached in its first week."""
    return activity.keyword_spread(read_trending_rows(spark, data_dir))


def channel_momentum_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and channel: appearances in the last 7 trending days against the 7 before."""
    return activity.channel_momentum_by_country(read_trending_rows(spark, data_dir))


def similar_channels_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each channel, the three channels whose keyword sets overlap its own the most (Jaccard)."""
    return similarity.similar_channels(read_trending_rows(spark, data_dir))


def video_cross_country_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video trending in several countries: days from its first trending day anywhere to each country's."""
    return activity.video_cross_country_lag(read_trending_rows(spark, data_dir))


def keyword_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a keyword's occurrences in a country exceed three times its previous 7-day average."""
    return activity.keyword_burst_days(read_trending_rows(spark, data_dir))


# --- dashboards ---------------------------------------------------------------------------


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per channel: videos, reach, countries, active days, best video, main category, leading keyword."""
    return dashboards.channel_profile(read_trending_rows(spark, data_dir))


def daily_video_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's daily chart by views, with every video's move since the day before."""
    return dashboards.daily_video_chart(read_trending_rows(spark, data_dir))


def video_daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, likes and comments that each video gained between its trending days."""
    return dashboards.video_daily_gains(read_trending_rows(spark, data_dir))


def publish_hour_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, weekday and hour of publishing: how many videos trended, how soon and how widely."""
    return dashboards.publish_hour_performance(read_trending_rows(spark, data_dir))


def trending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, videos, channels and likes per country, category and day, with all subtotals."""
    return dashboards.trending_cube(read_trending_rows(spark, data_dir))


def distinctive_keywords_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """How typical each keyword is of each country, compared with all others."""
    return dashboards.distinctive_keywords(read_trending_rows(spark, data_dir))


def keyword_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that suggest others of the same video, for recommending tags."""
    return associations.keyword_rules(read_trending_rows(spark, data_dir))


def similar_channels_by_keywords_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of channels that share at least half of their keywords, to find re-uploads."""
    return similarity.channel_pairs(read_table(spark, data_dir, "channel_uploads"))


def reupload_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who copied whom first among channels that re-upload each other's videos, and how each group grew."""
    return channels.reupload_origin(read_table(spark, data_dir, "channel_uploads"))


def upload_before_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's first trending day with its channel's latest upload before it."""
    return channels.upload_before_trend(read_trending_rows(spark, data_dir), read_table(spark, data_dir, "channel_uploads"))


def reach_over_any_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct videos and channels over the last 7 and 28 days, from stored daily summaries."""
    summaries = work_folder(spark, "daily-reach")
    reach.store_daily_reach(read_trending_rows(spark, data_dir), summaries)
    return reach.reach(spark, summaries)


def chart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a video stays on its country's chart for more than n days."""
    return activity.chart_survival(read_trending_rows(spark, data_dir))


def channel_peak_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most videos that each channel had on the charts at once, and when."""
    return channels.channel_peak_overlap(read_trending_rows(spark, data_dir))


def impostor_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of channel names within two typing errors of each other."""
    return channels.impostor_channels([read_table(spark, data_dir, t) for t in ("trending_rows", "channel_uploads")])


def channel_gain_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a channel's daily gain in views moves to a lasting new level."""
    return channels.channel_gain_shifts(read_trending_rows(spark, data_dir))


def channel_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders in which channels commonly reach one category after another."""
    return channels.channel_category_paths(read_trending_rows(spark, data_dir))


def next_country_for_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three countries where each channel is likeliest to trend next."""
    return channels.next_country(read_trending_rows(spark, data_dir))
