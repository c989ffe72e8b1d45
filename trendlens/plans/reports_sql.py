"""Expected-result SQL for the leaderboards, written independently of ``REPORTS``.

Each constant is a complete DuckDB query over a view named ``trending_rows``
(the typed feed). The tests run both sides and compare the rows; keeping
the SQL separate from the report declarations means a mistake in one is
not copied into the other.
"""

# Scored rows with their country, and one row per keyword occurrence.
ROWS_AND_KEYWORDS = """
WITH scored AS (
  SELECT *,
         substr(source_file, 1, 2) AS country,
         likes - 5 * dislikes + 23 * comment_count
           + CASE WHEN comments_disabled THEN -9999 ELSE 0 END AS score
  FROM trending_rows),
keywords AS (
  SELECT *, unnest(string_split(replace(tags, '"', ''), '|')) AS tag FROM scored)
"""

TOP_CHANNEL_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT channel_title FROM (
  SELECT channel_title, count(*) AS n FROM scored GROUP BY channel_title)
ORDER BY n DESC NULLS LAST, channel_title ASC NULLS LAST LIMIT 1
"""

TOP_CHANNEL_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, channel_title, country_wise_count FROM (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY country_wise_count DESC NULLS LAST, channel_title ASC NULLS LAST) AS rn
  FROM (SELECT country, channel_title, count(*) AS country_wise_count
        FROM scored GROUP BY country, channel_title))
WHERE rn = 1
"""

TOP_TAG_BY_VIEWS_SQL = ROWS_AND_KEYWORDS + """
SELECT tag, total_views FROM (
  SELECT tag, CAST(sum(views) AS BIGINT) AS total_views FROM keywords GROUP BY tag)
ORDER BY total_views DESC NULLS LAST, tag ASC NULLS LAST LIMIT 1
"""

VIDEO_LIKES_RANK_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, video_id, total_likes,
       rank() OVER (PARTITION BY country ORDER BY total_likes DESC NULLS LAST) AS rnk
FROM (SELECT country, video_id, CAST(sum(likes) AS BIGINT) AS total_likes
      FROM scored GROUP BY country, video_id)
"""

CATEGORY_LIKES_RANK_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, category_id, total_likes,
       rank() OVER (PARTITION BY country ORDER BY total_likes DESC NULLS LAST) AS rnk
FROM (SELECT country, category_id, CAST(sum(likes) AS BIGINT) AS total_likes
      FROM scored GROUP BY country, category_id)
"""

VIDEO_LIKES_RANK_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT video_id, total_likes, rank() OVER (ORDER BY total_likes DESC NULLS LAST) AS rnk
FROM (SELECT video_id, CAST(sum(likes) AS BIGINT) AS total_likes FROM scored GROUP BY video_id)
"""

CATEGORY_LIKES_RANK_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT category_id, total_likes, rank() OVER (ORDER BY total_likes DESC NULLS LAST) AS rnk
FROM (SELECT category_id, CAST(sum(likes) AS BIGINT) AS total_likes FROM scored GROUP BY category_id)
"""

TOP_CHANNEL_BY_SCORE_SQL = ROWS_AND_KEYWORDS + """
SELECT channel_title FROM (
  SELECT channel_title, sum(score) AS total_score FROM scored GROUP BY channel_title)
ORDER BY total_score DESC NULLS LAST, channel_title ASC NULLS LAST LIMIT 1
"""

TOP_VIDEO_BY_SCORE_SQL = ROWS_AND_KEYWORDS + """
SELECT video_id FROM (
  SELECT video_id, sum(score) AS total_score FROM scored GROUP BY video_id)
ORDER BY total_score DESC NULLS LAST, video_id ASC NULLS LAST LIMIT 1
"""

TOP_CATEGORY_LIKES_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, category_id, total_likes FROM (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY total_likes DESC NULLS LAST, category_id ASC NULLS LAST) AS rn
  FROM (SELECT country, category_id, CAST(sum(likes) AS BIGINT) AS total_likes
        FROM scored GROUP BY country, category_id))
WHERE rn = 1
"""

TOP_CATEGORY_LIKES_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT category_id, total_likes FROM (
  SELECT category_id, CAST(sum(likes) AS BIGINT) AS total_likes FROM scored GROUP BY category_id)
ORDER BY total_likes DESC NULLS LAST, category_id ASC NULLS LAST LIMIT 1
"""

TOP_KEYWORD_SCORE_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, tag, total_score, row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY total_score DESC NULLS LAST, tag ASC NULLS LAST) AS row_num
  FROM (SELECT country, tag, CAST(sum(score) AS BIGINT) AS total_score
        FROM keywords GROUP BY country, tag))
WHERE row_num = 1
"""

KEYWORD_SCORE_RANKING_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT tag, total_score,
       row_number() OVER (ORDER BY total_score DESC NULLS LAST, tag ASC NULLS LAST) AS row_num
FROM (SELECT tag, CAST(sum(score) AS BIGINT) AS total_score FROM keywords GROUP BY tag)
"""

TOP5_KEYWORDS_SCORE_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, tag, total_score FROM (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY total_score DESC NULLS LAST, tag ASC NULLS LAST) AS rn
  FROM (SELECT country, tag, CAST(sum(score) AS BIGINT) AS total_score
        FROM keywords GROUP BY country, tag))
WHERE rn <= 5
"""

TOP5_KEYWORDS_SCORE_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT tag, CAST(sum(score) AS BIGINT) AS total_score FROM keywords GROUP BY tag
ORDER BY total_score DESC NULLS LAST, tag ASC NULLS LAST LIMIT 5
"""

TOP5_KEYWORDS_LIKES_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, tag, total_likes FROM (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY total_likes DESC NULLS LAST, tag ASC NULLS LAST) AS rn
  FROM (SELECT country, tag, CAST(sum(likes) AS BIGINT) AS total_likes
        FROM keywords GROUP BY country, tag))
WHERE rn <= 5
"""

TOP5_KEYWORDS_LIKES_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT tag, CAST(sum(likes) AS BIGINT) AS total_likes FROM keywords GROUP BY tag
ORDER BY total_likes DESC NULLS LAST, tag ASC NULLS LAST LIMIT 5
"""

TOP5_KEYWORDS_DISLIKES_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, tag, total_dislikes FROM (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY total_dislikes DESC NULLS LAST, tag ASC NULLS LAST) AS rn
  FROM (SELECT country, tag, CAST(sum(dislikes) AS BIGINT) AS total_dislikes
        FROM keywords GROUP BY country, tag))
WHERE rn <= 5
"""

TOP5_KEYWORDS_DISLIKES_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT tag, CAST(sum(dislikes) AS BIGINT) AS total_dislikes FROM keywords GROUP BY tag
ORDER BY total_dislikes DESC NULLS LAST, tag ASC NULLS LAST LIMIT 5
"""

TOP_KEYWORD_VIEWS_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, tag, total_views FROM (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY total_views DESC NULLS LAST, tag ASC NULLS LAST) AS rn
  FROM (SELECT country, tag, CAST(sum(views) AS BIGINT) AS total_views
        FROM keywords GROUP BY country, tag))
WHERE rn = 1
"""

TOP_KEYWORD_VIEWS_GLOBAL_SQL = TOP_TAG_BY_VIEWS_SQL

TOP_KEYWORD_TRENDING_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT country, tag, total_trending FROM (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY total_trending DESC NULLS LAST, tag ASC NULLS LAST) AS rn
  FROM (SELECT country, tag, count(*) AS total_trending FROM keywords GROUP BY country, tag))
WHERE rn = 1
"""

TOP_KEYWORD_TRENDING_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT tag, count(*) AS total_trending FROM keywords GROUP BY tag
ORDER BY total_trending DESC NULLS LAST, tag ASC NULLS LAST LIMIT 1
"""

DAILY_TOP_KEYWORD_BY_COUNTRY_SQL = ROWS_AND_KEYWORDS + """
SELECT trending_date, country, tag, total_likes FROM (
  SELECT *, row_number() OVER (PARTITION BY trending_date, country
           ORDER BY total_likes DESC NULLS LAST, tag ASC NULLS LAST) AS rn
  FROM (SELECT trending_date, country, tag, CAST(sum(likes) AS BIGINT) AS total_likes
        FROM keywords GROUP BY trending_date, country, tag))
WHERE rn = 1
ORDER BY trending_date NULLS FIRST, country
"""

DAILY_TOP_KEYWORD_GLOBAL_SQL = ROWS_AND_KEYWORDS + """
SELECT trending_date, tag, total_likes FROM (
  SELECT *, row_number() OVER (PARTITION BY trending_date
           ORDER BY total_likes DESC NULLS LAST, tag ASC NULLS LAST) AS rn
  FROM (SELECT trending_date, tag, CAST(sum(likes) AS BIGINT) AS total_likes
        FROM keywords GROUP BY trending_date, tag))
WHERE rn = 1
ORDER BY trending_date NULLS FIRST
"""

REPORT_SQL = {
    "top_channel_global": TOP_CHANNEL_GLOBAL_SQL,
    "top_channel_by_country": TOP_CHANNEL_BY_COUNTRY_SQL,
    "top_tag_by_views": TOP_TAG_BY_VIEWS_SQL,
    "video_likes_rank_by_country": VIDEO_LIKES_RANK_BY_COUNTRY_SQL,
    "category_likes_rank_by_country": CATEGORY_LIKES_RANK_BY_COUNTRY_SQL,
    "video_likes_rank_global": VIDEO_LIKES_RANK_GLOBAL_SQL,
    "category_likes_rank_global": CATEGORY_LIKES_RANK_GLOBAL_SQL,
    "top_channel_by_score": TOP_CHANNEL_BY_SCORE_SQL,
    "top_video_by_score": TOP_VIDEO_BY_SCORE_SQL,
    "top_category_likes_by_country": TOP_CATEGORY_LIKES_BY_COUNTRY_SQL,
    "top_category_likes_global": TOP_CATEGORY_LIKES_GLOBAL_SQL,
    "top_keyword_score_by_country": TOP_KEYWORD_SCORE_BY_COUNTRY_SQL,
    "keyword_score_ranking_global": KEYWORD_SCORE_RANKING_GLOBAL_SQL,
    "top5_keywords_score_by_country": TOP5_KEYWORDS_SCORE_BY_COUNTRY_SQL,
    "top5_keywords_score_global": TOP5_KEYWORDS_SCORE_GLOBAL_SQL,
    "top5_keywords_likes_by_country": TOP5_KEYWORDS_LIKES_BY_COUNTRY_SQL,
    "top5_keywords_likes_global": TOP5_KEYWORDS_LIKES_GLOBAL_SQL,
    "top5_keywords_dislikes_by_country": TOP5_KEYWORDS_DISLIKES_BY_COUNTRY_SQL,
    "top5_keywords_dislikes_global": TOP5_KEYWORDS_DISLIKES_GLOBAL_SQL,
    "top_keyword_views_by_country": TOP_KEYWORD_VIEWS_BY_COUNTRY_SQL,
    "top_keyword_views_global": TOP_KEYWORD_VIEWS_GLOBAL_SQL,
    "top_keyword_trending_by_country": TOP_KEYWORD_TRENDING_BY_COUNTRY_SQL,
    "top_keyword_trending_global": TOP_KEYWORD_TRENDING_GLOBAL_SQL,
    "daily_top_keyword_by_country": DAILY_TOP_KEYWORD_BY_COUNTRY_SQL,
    "daily_top_keyword_global": DAILY_TOP_KEYWORD_GLOBAL_SQL,
}
