"""Expected-result SQL for the final state of the live jobs, over the whole ``trending_rows`` view."""

from trendlens.plans.reports_sql import ROWS_AND_KEYWORDS
from trendlens.plans.tables_sql import CHANNEL_COUNT_WINDOW_SQL, DAY_EXPR, KEYWORD_TOTALS_BY_COUNTRY_SQL

STREAM_KEYWORD_TOTALS_SQL = KEYWORD_TOTALS_BY_COUNTRY_SQL

STREAM_CHANNEL_APPEARANCES_SQL = CHANNEL_COUNT_WINDOW_SQL

STREAM_DEDUP_ROWS_SQL = """
SELECT DISTINCT video_id, trending_date, title, channel_title, category_id, publish_time, tags, views, likes,
       dislikes, comment_count, comments_disabled, ratings_disabled, video_error_or_removed, source_file,
       ingested_at
FROM trending_rows
"""

STREAM_HOURLY_INGEST_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', ingested_at)) AS window_start, substr(source_file, 1, 2) AS country,
       count(*) AS n_rows, CAST(sum(views) AS BIGINT) AS total_views,
       count(DISTINCT video_id) AS n_distinct_videos
FROM trending_rows GROUP BY 1, 2
"""

STREAM_DAILY_TOP_KEYWORD_LATE_SQL = ROWS_AND_KEYWORDS.replace(
    "FROM trending_rows)", f"FROM (SELECT *, {DAY_EXPR} AS day FROM trending_rows))"
) + """
SELECT day, country, tag, total_likes FROM (
  SELECT *, row_number() OVER (PARTITION BY day, country ORDER BY total_likes DESC NULLS LAST, tag) AS rn
  FROM (SELECT day, country, tag, CAST(sum(likes) AS BIGINT) AS total_likes
        FROM keywords
        WHERE day IS NOT NULL AND timezone('UTC', ingested_at) <= CAST(day + 1 AS TIMESTAMP) + INTERVAL 72 HOUR
        GROUP BY day, country, tag))
WHERE rn = 1
"""

LATE_ROWS_BY_COUNTRY_DAY_SQL = f"""
SELECT day, country, count(*) AS n_late, max(ingested_at) AS last_ingested_at
FROM (SELECT *, substr(source_file, 1, 2) AS country, {DAY_EXPR} AS day FROM trending_rows)
WHERE day IS NOT NULL AND timezone('UTC', ingested_at) > CAST(day + 1 AS TIMESTAMP) + INTERVAL 72 HOUR
GROUP BY day, country
"""

STREAM_SQL = {
    "stream_keyword_totals": STREAM_KEYWORD_TOTALS_SQL,
    "stream_channel_appearances": STREAM_CHANNEL_APPEARANCES_SQL,
    "stream_dedup_rows": STREAM_DEDUP_ROWS_SQL,
    "stream_hourly_ingest_counts": STREAM_HOURLY_INGEST_COUNTS_SQL,
    "stream_daily_top_keyword_late": STREAM_DAILY_TOP_KEYWORD_LATE_SQL,
    "late_rows_by_country_day": LATE_ROWS_BY_COUNTRY_DAY_SQL,
}

STREAM_SQL["stream_video_breakouts"] = """
SELECT substr(source_file, 1, 2) AS country, video_id, timezone('UTC', min(ingested_at)) AS alerted_at,
       min(views) FILTER (ingested_at = first_at) AS views
FROM (SELECT *, min(ingested_at) OVER (PARTITION BY substr(source_file, 1, 2), video_id) AS first_at
      FROM trending_rows WHERE views >= 1000000 AND video_id <> '#NAME?')
GROUP BY 1, 2
"""
