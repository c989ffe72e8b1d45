"""Expected-result SQL for the keyword, entity, calendar and quality tables.

DuckDB queries over a view named ``trending_rows`` (and ``video_categories``
where named), written independently of the Spark plans for the tests.
"""

from trendlens.plans.reports_sql import ROWS_AND_KEYWORDS

# A trending date read as yy.dd.mm (year 20yy); NULL when unreadable.
DAY_EXPR = """CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}')
  THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END"""

ENGAGEMENT_SCORE_SQL = """
SELECT video_id, substr(source_file, 1, 2) AS country, trending_date,
       likes AS likes_score, -5 * dislikes AS dislikes_score, 23 * comment_count AS comments_score,
       CASE WHEN comments_disabled THEN -9999 ELSE 0 END AS comments_disabled_score,
       likes - 5 * dislikes + 23 * comment_count
         + CASE WHEN comments_disabled THEN -9999 ELSE 0 END AS score
FROM trending_rows
"""

EXPLODE_TAGS_SQL = ROWS_AND_KEYWORDS + """
SELECT video_id, country, trending_date, tag FROM keywords
"""

KEYWORD_TOTALS_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, tag, CAST(sum(views) AS BIGINT) AS total_views, count(*) AS total_trending,
       CAST(sum(score) AS BIGINT) AS total_score, CAST(sum(likes) AS BIGINT) AS total_likes,
       CAST(sum(dislikes) AS BIGINT) AS total_dislikes
FROM keywords GROUP BY country, tag
"""

KEYWORD_TOTALS_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT tag, CAST(sum(views) AS BIGINT) AS total_views, count(*) AS total_trending,
       CAST(sum(score) AS BIGINT) AS total_score, CAST(sum(likes) AS BIGINT) AS total_likes,
       CAST(sum(dislikes) AS BIGINT) AS total_dislikes
FROM keywords GROUP BY tag
"""

KEYWORD_POSITIONS_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
, t AS (
SELECT country, tag, CAST(sum(views) AS BIGINT) AS total_views, count(*) AS total_trending,
       CAST(sum(score) AS BIGINT) AS total_score, CAST(sum(likes) AS BIGINT) AS total_likes,
       CAST(sum(dislikes) AS BIGINT) AS total_dislikes
FROM keywords GROUP BY country, tag)
SELECT *,
  row_number() OVER (PARTITION BY country ORDER BY total_views DESC NULLS LAST, tag) AS pos_views,
  row_number() OVER (PARTITION BY country ORDER BY total_trending DESC NULLS LAST, tag) AS pos_trending,
  row_number() OVER (PARTITION BY country ORDER BY total_score DESC NULLS LAST, tag) AS pos_score,
  row_number() OVER (PARTITION BY country ORDER BY total_likes DESC NULLS LAST, tag) AS pos_likes,
  row_number() OVER (PARTITION BY country ORDER BY total_dislikes DESC NULLS LAST, tag) AS pos_dislikes
FROM t
"""

KEYWORD_SCORE_RANKING_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, tag, total_score,
       row_number() OVER (PARTITION BY country ORDER BY total_score DESC NULLS LAST, tag) AS row_num
FROM (SELECT country, tag, CAST(sum(score) AS BIGINT) AS total_score FROM keywords GROUP BY country, tag)
"""

DAILY_KEYWORD_LIKES_RANKING_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT trending_date, country, tag, total_likes,
       rank() OVER (PARTITION BY trending_date, country ORDER BY total_likes DESC NULLS LAST) AS rnk
FROM (SELECT trending_date, country, tag, CAST(sum(likes) AS BIGINT) AS total_likes
      FROM keywords GROUP BY trending_date, country, tag)
"""

CHANNEL_SCORE_RANKING_SQL = ROWS_AND_KEYWORDS + """
SELECT channel_title, total_score, rank() OVER (ORDER BY total_score DESC NULLS LAST) AS rnk
FROM (SELECT channel_title, CAST(sum(score) AS BIGINT) AS total_score FROM scored GROUP BY channel_title)
"""

VIDEO_SCORE_RANKING_SQL = ROWS_AND_KEYWORDS + """
SELECT video_id, total_score, rank() OVER (ORDER BY total_score DESC NULLS LAST) AS rnk
FROM (SELECT video_id, CAST(sum(score) AS BIGINT) AS total_score FROM scored GROUP BY video_id)
"""

CATEGORY_SCORE_RANKING_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, category_id, total_score,
       rank() OVER (PARTITION BY country ORDER BY total_score DESC NULLS LAST) AS rnk
FROM (SELECT country, category_id, CAST(sum(score) AS BIGINT) AS total_score
      FROM scored GROUP BY country, category_id)
"""

CHANNEL_COUNT_WINDOW_SQL = """
SELECT substr(source_file, 1, 2) AS country, channel_title, count(*) AS country_wise_count
FROM trending_rows GROUP BY 1, 2
"""

TOP_K_CHANNELS_BY_COUNTRY_SQL = """
SELECT * FROM (
  SELECT country, channel_title, country_wise_count,
         row_number() OVER (PARTITION BY country
           ORDER BY country_wise_count DESC, channel_title ASC NULLS LAST) AS row_num
  FROM (SELECT substr(source_file, 1, 2) AS country, channel_title, count(*) AS country_wise_count
        FROM trending_rows GROUP BY 1, 2))
WHERE row_num <= 1
"""

CHANNEL_DISTINCT_VIDEOS_BY_COUNTRY_SQL = """
SELECT country, channel_title, n_videos FROM (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY n_videos DESC, channel_title ASC NULLS LAST) AS rn
  FROM (SELECT substr(source_file, 1, 2) AS country, channel_title, count(DISTINCT video_id) AS n_videos
        FROM trending_rows GROUP BY 1, 2))
WHERE rn = 1
"""

CHANNEL_DISTINCT_VIDEOS_GLOBAL_SQL = """
SELECT channel_title, count(DISTINCT video_id) AS n_videos FROM trending_rows GROUP BY 1
ORDER BY n_videos DESC, channel_title ASC NULLS LAST LIMIT 1
"""

DAILY_TOP_VIDEO_VIEWS_BY_COUNTRY_SQL = """
SELECT trending_date, country, video_id, total_views FROM (
  SELECT *, row_number() OVER (PARTITION BY trending_date, country
           ORDER BY total_views DESC NULLS LAST, video_id ASC NULLS LAST) AS rn
  FROM (SELECT trending_date, substr(source_file, 1, 2) AS country, video_id,
               CAST(sum(views) AS BIGINT) AS total_views
        FROM trending_rows GROUP BY 1, 2, 3))
WHERE rn = 1
"""

CATEGORY_LIKES_RANK_NAMED_SQL = """
WITH r AS (
  SELECT country, category_id, total_likes,
         rank() OVER (PARTITION BY country ORDER BY total_likes DESC NULLS LAST) AS rnk
  FROM (SELECT substr(source_file, 1, 2) AS country, category_id, CAST(sum(likes) AS BIGINT) AS total_likes
        FROM trending_rows GROUP BY 1, 2)),
c AS (SELECT DISTINCT country, category_id, title FROM video_categories)
SELECT r.country, r.category_id, c.title AS category_title, r.total_likes, r.rnk
FROM r LEFT JOIN c ON r.country = c.country AND r.category_id = c.category_id
"""

VIDEO_TRENDING_RUNS_SQL = f"""
SELECT substr(source_file, 1, 2) AS country, video_id, count(*) AS n_rows,
       count(DISTINCT {DAY_EXPR}) AS n_days, min({DAY_EXPR}) AS first_day,
       max({DAY_EXPR}) AS last_day, max(views) AS max_views
FROM trending_rows GROUP BY 1, 2
"""

TRENDING_STREAKS_SQL = f"""
WITH d AS (
  SELECT DISTINCT substr(source_file, 1, 2) AS country, video_id, {DAY_EXPR} AS day
  FROM trending_rows WHERE video_id IS NOT NULL),
g AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY country, video_id ORDER BY day) AS INTEGER) AS grp
  FROM d WHERE day IS NOT NULL)
SELECT country, video_id, min(day) AS streak_start, max(day) AS streak_end, count(*) AS n_days
FROM g GROUP BY country, video_id, grp
"""

DAYS_TO_FIRST_TREND_SQL = f"""
SELECT country, video_id, first_day, publish_day, CAST(first_day - publish_day AS BIGINT) AS days_to_trend
FROM (
  SELECT substr(source_file, 1, 2) AS country, video_id, min({DAY_EXPR}) AS first_day,
         CAST(timezone('UTC', min(publish_time)) AS DATE) AS publish_day
  FROM trending_rows WHERE video_id IS NOT NULL GROUP BY 1, 2)
WHERE first_day IS NOT NULL AND publish_day IS NOT NULL
"""

DAILY_COUNTRY_ACTIVITY_SQL = f"""
SELECT day, country, count(*) AS n_rows, count(DISTINCT video_id) AS n_videos,
       CAST(sum(views) AS BIGINT) AS total_views,
       count(*) FILTER (WHERE timezone('UTC', ingested_at) > CAST(day + 1 AS TIMESTAMP) + INTERVAL 24 HOUR) AS n_late
FROM (SELECT *, substr(source_file, 1, 2) AS country, {DAY_EXPR} AS day FROM trending_rows)
WHERE day IS NOT NULL
GROUP BY day, country
"""

APPEARANCE_DUPLICATES_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM trending_rows GROUP BY ALL)
SELECT substr(source_file, 1, 2) AS country, video_id, trending_date, CAST(sum(copies) AS BIGINT) AS n_rows,
       count(*) AS n_versions, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM v GROUP BY 1, 2, 3 HAVING sum(copies) >= 2
"""

TRENDING_QUALITY_PROFILE_SQL = """
WITH r AS (SELECT *, substr(source_file, 1, 2) AS country FROM trending_rows),
d AS (SELECT country, count(*) AS n_distinct
      FROM (SELECT DISTINCT * FROM r) GROUP BY country)
SELECT r.country, count(*) AS n_rows, count(*) - any_value(d.n_distinct) AS n_repeat_rows,
       count(*) FILTER (WHERE video_id IS NULL OR video_id = '#NAME?') AS n_junk_video_id,
       count(*) FILTER (WHERE tags IS NULL) AS n_null_tags,
       count(*) FILTER (WHERE trending_date IS NULL) AS n_null_trending_date,
       count(*) FILTER (WHERE views IS NULL) AS n_null_views,
       count(*) FILTER (WHERE likes IS NULL) AS n_null_likes,
       count(*) FILTER (WHERE dislikes IS NULL) AS n_null_dislikes,
       count(*) FILTER (WHERE comment_count IS NULL) AS n_null_comment_count,
       count(*) FILTER (WHERE video_error_or_removed) AS n_removed
FROM r JOIN d ON r.country = d.country GROUP BY r.country
"""

TABLE_SQL = {
    "engagement_score": ENGAGEMENT_SCORE_SQL,
    "explode_tags": EXPLODE_TAGS_SQL,
    "keyword_totals_by_country": KEYWORD_TOTALS_BY_COUNTRY_SQL,
    "keyword_totals_global": KEYWORD_TOTALS_GLOBAL_SQL,
    "keyword_positions_by_country": KEYWORD_POSITIONS_BY_COUNTRY_SQL,
    "keyword_score_ranking_by_country": KEYWORD_SCORE_RANKING_BY_COUNTRY_SQL,
    "daily_keyword_likes_ranking_by_country": DAILY_KEYWORD_LIKES_RANKING_BY_COUNTRY_SQL,
    "channel_score_ranking": CHANNEL_SCORE_RANKING_SQL,
    "video_score_ranking": VIDEO_SCORE_RANKING_SQL,
    "category_score_ranking_by_country": CATEGORY_SCORE_RANKING_BY_COUNTRY_SQL,
    "channel_count_window": CHANNEL_COUNT_WINDOW_SQL,
    "top_k_channels_by_country": TOP_K_CHANNELS_BY_COUNTRY_SQL,
    "channel_distinct_videos_by_country": CHANNEL_DISTINCT_VIDEOS_BY_COUNTRY_SQL,
    "channel_distinct_videos_global": CHANNEL_DISTINCT_VIDEOS_GLOBAL_SQL,
    "daily_top_video_views_by_country": DAILY_TOP_VIDEO_VIEWS_BY_COUNTRY_SQL,
    "category_likes_rank_named": CATEGORY_LIKES_RANK_NAMED_SQL,
    "video_trending_runs": VIDEO_TRENDING_RUNS_SQL,
    "trending_streaks": TRENDING_STREAKS_SQL,
    "days_to_first_trend": DAYS_TO_FIRST_TREND_SQL,
    "daily_country_activity": DAILY_COUNTRY_ACTIVITY_SQL,
    "appearance_duplicates": APPEARANCE_DUPLICATES_SQL,
    "trending_quality_profile": TRENDING_QUALITY_PROFILE_SQL,
}

KEYWORD_SPREAD_SQL = ROWS_AND_KEYWORDS.replace(
    "FROM trending_rows)", f"FROM (SELECT *, {DAY_EXPR} AS day FROM trending_rows))"
) + """
, firsts AS (SELECT tag, country, min(day) AS country_first FROM keywords WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT tag, min(country_first) AS first_day, count(*) AS n_countries,
       count(*) FILTER (WHERE country_first - (SELECT min(f2.country_first) FROM firsts f2 WHERE f2.tag = f.tag) < 7)
         AS n_countries_first_week
FROM firsts f GROUP BY tag
"""

CHANNEL_MOMENTUM_BY_COUNTRY_SQL = f"""
WITH r AS (SELECT substr(source_file, 1, 2) AS country, channel_title, {DAY_EXPR} AS day FROM trending_rows),
d AS (SELECT * FROM r WHERE day IS NOT NULL),
l AS (SELECT country, max(day) AS last_day FROM d GROUP BY country),
a AS (SELECT d.country, d.channel_title, l.last_day - d.day AS age FROM d JOIN l ON d.country = l.country)
SELECT country, channel_title, count(*) FILTER (WHERE age < 7) AS recent_rows,
       count(*) FILTER (WHERE age >= 7) AS previous_rows,
       count(*) FILTER (WHERE age < 7) - count(*) FILTER (WHERE age >= 7) AS change
FROM a WHERE age < 14 GROUP BY country, channel_title
"""

TABLE_SQL["keyword_spread"] = KEYWORD_SPREAD_SQL
TABLE_SQL["channel_momentum_by_country"] = CHANNEL_MOMENTUM_BY_COUNTRY_SQL

VIDEO_CROSS_COUNTRY_LAG_SQL = f"""
WITH f AS (
  SELECT video_id, substr(source_file, 1, 2) AS country, min({DAY_EXPR}) AS first_day
  FROM trending_rows WHERE video_id IS NOT NULL AND video_id <> '#NAME?' AND {DAY_EXPR} IS NOT NULL
  GROUP BY 1, 2),
v AS (SELECT video_id, min(first_day) AS first_anywhere, count(*) AS n FROM f GROUP BY video_id)
SELECT f.video_id, f.country, f.first_day, CAST(f.first_day - v.first_anywhere AS BIGINT) AS lag_days
FROM f JOIN v ON f.video_id = v.video_id WHERE v.n >= 2
"""

TABLE_SQL["video_cross_country_lag"] = VIDEO_CROSS_COUNTRY_LAG_SQL

KEYWORD_BURST_DAYS_SQL = ROWS_AND_KEYWORDS.replace(
    "FROM trending_rows)", f"FROM (SELECT *, {DAY_EXPR} AS day FROM trending_rows))"
) + """
, d AS (SELECT tag, country, day, count(*) AS occurrences FROM keywords WHERE day IS NOT NULL GROUP BY 1, 2, 3),
p AS (
  SELECT *, coalesce(sum(occurrences) OVER (
      PARTITION BY tag, country ORDER BY CAST(day - DATE '1970-01-01' AS BIGINT)
      RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS previous
  FROM d)
SELECT tag, country, day, occurrences, previous / 7.0 AS previous_average
FROM p WHERE previous > 0 AND occurrences > 3.0 * (previous / 7.0)
"""

TABLE_SQL["keyword_burst_days"] = KEYWORD_BURST_DAYS_SQL
