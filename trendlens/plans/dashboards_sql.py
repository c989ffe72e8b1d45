"""Expected-result SQL for the dashboard tables, keyword rules and similar channels.

DuckDB queries over views named ``trending_rows`` and ``channel_uploads``.
"""

from trendlens.plans.tables_sql import DAY_EXPR

# Rows with a usable video id, their country and day; and one row per real keyword.
KNOWN = f"""
WITH known AS (
  SELECT *, substr(source_file, 1, 2) AS country, {DAY_EXPR} AS day
  FROM trending_rows WHERE video_id <> '#NAME?'),
keywords AS (
  SELECT * FROM (SELECT *, unnest(string_split(replace(tags, '"', ''), '|')) AS tag FROM known)
  WHERE tag NOT IN ('', '[none]'))
"""

CHANNEL_PROFILE_SQL = KNOWN + """
, peaks AS (SELECT channel_title, video_id, max(views) AS peak FROM known GROUP BY ALL),
best AS (
  SELECT * FROM peaks WHERE peak IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel_title ORDER BY peak DESC, video_id) = 1),
category AS (
  SELECT channel_title, category_id, count(DISTINCT video_id) AS n FROM known WHERE category_id IS NOT NULL
  GROUP BY channel_title, category_id
  QUALIFY row_number() OVER (PARTITION BY channel_title ORDER BY n DESC, category_id) = 1),
keyword AS (
  SELECT channel_title, tag, count(DISTINCT video_id) AS n FROM keywords GROUP BY channel_title, tag
  QUALIFY row_number() OVER (PARTITION BY channel_title ORDER BY n DESC, tag) = 1)
SELECT k.channel_title, count(DISTINCT k.video_id), count(DISTINCT country), count(DISTINCT day), min(day), max(day),
       (SELECT CAST(sum(peak) AS BIGINT) FROM peaks p WHERE p.channel_title = k.channel_title),
       any_value(best.video_id), any_value(category.category_id), any_value(keyword.tag)
FROM known k LEFT JOIN best USING (channel_title) LEFT JOIN category USING (channel_title)
LEFT JOIN keyword USING (channel_title)
WHERE k.channel_title IS NOT NULL GROUP BY k.channel_title
"""

DAILY_VIDEO_CHART_SQL = KNOWN + """
, daily AS (
  SELECT country, day, video_id, max(views) AS views FROM known
  WHERE day IS NOT NULL AND views IS NOT NULL GROUP BY ALL),
chart AS (SELECT *, rank() OVER (PARTITION BY country, day ORDER BY views DESC) AS position FROM daily)
SELECT c.country, c.day, c.video_id, c.views, c.position, p.position,
       min(c.position) OVER sofar, count(*) OVER sofar
FROM chart c LEFT JOIN chart p ON p.country = c.country AND p.video_id = c.video_id AND p.day = c.day - 1
WINDOW sofar AS (PARTITION BY c.country, c.video_id ORDER BY c.day)
"""

VIDEO_DAILY_GAINS_SQL = KNOWN + """
, daily AS (
  SELECT country, video_id, day, max(views) AS v, max(likes) AS l, max(comment_count) AS c
  FROM known WHERE day IS NOT NULL GROUP BY ALL)
SELECT country, video_id, day, v, l, c, lag(day) OVER w, v - lag(v) OVER w, l - lag(l) OVER w, c - lag(c) OVER w
FROM daily WINDOW w AS (PARTITION BY country, video_id ORDER BY day)
"""

PUBLISH_HOUR_PERFORMANCE_SQL = KNOWN + """
, videos AS (
  SELECT country, video_id, min(publish_time) AS published, min(day) AS first_day, max(views) AS peak
  FROM known GROUP BY ALL HAVING published IS NOT NULL AND first_day IS NOT NULL)
SELECT country, isodow(published), hour(published), count(*),
       CAST(median(first_day - CAST(published AS DATE)) AS DOUBLE), CAST(median(peak) AS DOUBLE)
FROM videos GROUP BY ALL
"""

TRENDING_CUBE_SQL = f"""
SELECT country, category_id, day, grouping(country) = 1, grouping(category_id) = 1, grouping(day) = 1,
       count(*), count(DISTINCT video_id), count(DISTINCT channel_title), CAST(sum(likes) AS BIGINT)
FROM (SELECT *, substr(source_file, 1, 2) AS country, {DAY_EXPR} AS day FROM trending_rows)
GROUP BY CUBE (country, category_id, day)
"""

DISTINCTIVE_KEYWORDS_BY_COUNTRY_SQL = KNOWN + """
, sizes AS (SELECT country, count(DISTINCT video_id) AS size FROM known GROUP BY ALL),
counts AS (SELECT country, tag, count(DISTINCT video_id) AS n FROM keywords GROUP BY ALL),
rates AS (
  SELECT country, tag, n, 1000.0 * n / size AS here,
         coalesce(1000.0 * (SELECT sum(o.n) FROM counts o WHERE o.tag = c.tag AND o.country <> c.country)
                  / (SELECT sum(o.size) FROM sizes o WHERE o.country <> c.country), 0) AS elsewhere
  FROM counts c JOIN sizes USING (country))
SELECT country, tag, n, here, elsewhere, (here + 1) / (elsewhere + 1) FROM rates
"""

KEYWORD_ASSOCIATION_RULES_SQL = KNOWN + """
, sets AS (SELECT DISTINCT video_id, tag FROM keywords),
total AS (SELECT count(DISTINCT video_id) AS n FROM sets),
counts AS (SELECT tag, count(*) AS n FROM sets GROUP BY tag),
pairs AS (
  SELECT a.tag AS tag, b.tag AS other, count(*) AS n
  FROM sets a JOIN sets b ON a.video_id = b.video_id AND a.tag <> b.tag GROUP BY ALL)
SELECT p.tag, p.other, p.n, p.n / a.n, (p.n / a.n) / (b.n / total.n)
FROM pairs p JOIN counts a ON a.tag = p.tag JOIN counts b ON b.tag = p.other, total
WHERE p.n * 500 >= total.n AND p.n * 5 >= a.n
"""

SIMILAR_CHANNELS_BY_KEYWORDS_THRESHOLD_SQL = """
WITH sets AS (
  SELECT DISTINCT channel_title, tag
  FROM (SELECT channel_title, unnest(string_split(replace(tags, '"', ''), '|')) AS tag FROM channel_uploads)
  WHERE channel_title IS NOT NULL AND tag NOT IN ('', '[none]')),
sizes AS (SELECT channel_title, count(*) AS n FROM sets GROUP BY ALL),
shared AS (
  SELECT a.channel_title AS a, b.channel_title AS b, count(*) AS n
  FROM sets a JOIN sets b ON a.tag = b.tag AND a.channel_title < b.channel_title GROUP BY ALL)
SELECT a, b, s.n, s.n / (x.n + y.n - s.n)
FROM shared s JOIN sizes x ON x.channel_title = a JOIN sizes y ON y.channel_title = b
WHERE s.n * 2 >= x.n + y.n - s.n
"""

DASHBOARD_SQL = {
    "channel_profile": CHANNEL_PROFILE_SQL,
    "daily_video_chart": DAILY_VIDEO_CHART_SQL,
    "video_daily_gains": VIDEO_DAILY_GAINS_SQL,
    "publish_hour_performance": PUBLISH_HOUR_PERFORMANCE_SQL,
    "trending_cube": TRENDING_CUBE_SQL,
    "distinctive_keywords_by_country": DISTINCTIVE_KEYWORDS_BY_COUNTRY_SQL,
    "keyword_association_rules": KEYWORD_ASSOCIATION_RULES_SQL,
    "similar_channels_by_keywords_threshold": SIMILAR_CHANNELS_BY_KEYWORDS_THRESHOLD_SQL,
}
