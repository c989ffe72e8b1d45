"""Eight hand-checkable trending rows and the report rows they must give.

The rows are made up for the tests. Dates are day.month so that text order
differs from calendar order; the tags cover quoted, repeated, empty and
case-variant keywords, NULL tags, NULL measures and an all-NULL group.
"""

GOLDEN_SCHEMA = (
    "country string, video_id string, trending_date string, channel_title string, category_id long, "
    "tags string, views long, likes long, dislikes long, comment_count long, comments_disabled boolean"
)

GOLDEN_ROWS = [
    ("US", "v1", "31.01", "Alpha", 10, '"cat"|"dog"', 100, 10, 1, 2, False),
    ("US", "v1", "01.02", "Alpha", 10, '"cat"|"dog"', 200, 20, 2, 3, False),
    ("US", "v2", "31.01", "Beta", 20, "cat|cat", 50, 30, 0, 0, True),
    ("US", "v3", "01.02", "Beta", 20, "Cat| cat|", 70, 5, 4, 1, None),
    ("GB", "v1", "31.01", "Alpha", 10, '"cat"|"dog"', 100, 10, 1, 2, False),
    ("GB", "v4", "01.02", "Gamma", 30, None, 900, 40, 0, 0, False),
    ("GB", "v5", "01.02", None, None, "fish", 10, None, 9, 1, False),
    ("GB", "v6", "31.01", "Gamma", 30, "dog", 5, 7, None, 1, False),
]

GOLDEN_SCORES = [51, 79, -9969, 8, 51, 40, None, None]

EXPECTED = {
    "top_channel_global": [("Alpha",)],
    "top_channel_by_country": [("GB", "Gamma", 2), ("US", "Alpha", 2)],
    "top_tag_by_views": [("cat", 500)],
    "video_likes_rank_by_country": [
        ("GB", "v4", 40, 1), ("GB", "v1", 10, 2), ("GB", "v6", 7, 3), ("GB", "v5", None, 4),
        ("US", "v1", 30, 1), ("US", "v2", 30, 1), ("US", "v3", 5, 3)],
    "category_likes_rank_by_country": [
        ("GB", 30, 47, 1), ("GB", 10, 10, 2), ("GB", None, None, 3), ("US", 20, 35, 1), ("US", 10, 30, 2)],
    "video_likes_rank_global": [
        ("v1", 40, 1), ("v4", 40, 1), ("v2", 30, 3), ("v6", 7, 4), ("v3", 5, 5), ("v5", None, 6)],
    "category_likes_rank_global": [(30, 47, 1), (10, 40, 2), (20, 35, 3), (None, None, 4)],
    "top_channel_by_score": [("Alpha",)],
    "top_video_by_score": [("v1",)],
    "top_category_likes_by_country": [("GB", 30, 47), ("US", 20, 35)],
    "top_category_likes_global": [(30, 47)],
    "top_keyword_score_by_country": [("GB", "cat", 51, 1), ("US", "dog", 130, 1)],
    "keyword_score_ranking_global": [
        ("dog", 181, 1), ("", 8, 2), (" cat", 8, 3), ("Cat", 8, 4), ("cat", -19757, 5), ("fish", None, 6)],
    "top5_keywords_score_by_country": [
        ("GB", "cat", 51), ("GB", "dog", 51), ("GB", "fish", None), ("US", "dog", 130), ("US", "", 8),
        ("US", " cat", 8), ("US", "Cat", 8), ("US", "cat", -19808)],
    "top5_keywords_score_global": [("dog", 181), ("", 8), (" cat", 8), ("Cat", 8), ("cat", -19757)],
    "top5_keywords_likes_by_country": [
        ("GB", "dog", 17), ("GB", "cat", 10), ("GB", "fish", None), ("US", "cat", 90), ("US", "dog", 30),
        ("US", "", 5), ("US", " cat", 5), ("US", "Cat", 5)],
    "top5_keywords_likes_global": [("cat", 100), ("dog", 47), ("", 5), (" cat", 5), ("Cat", 5)],
    "top5_keywords_dislikes_by_country": [
        ("GB", "fish", 9), ("GB", "cat", 1), ("GB", "dog", 1), ("US", "", 4), ("US", " cat", 4), ("US", "Cat", 4),
        ("US", "cat", 3), ("US", "dog", 3)],
    "top5_keywords_dislikes_global": [("fish", 9), ("", 4), (" cat", 4), ("Cat", 4), ("cat", 4)],
    "top_keyword_views_by_country": [("GB", "dog", 105), ("US", "cat", 400)],
    "top_keyword_views_global": [("cat", 500)],
    "top_keyword_trending_by_country": [("GB", "dog", 2), ("US", "cat", 4)],
    "top_keyword_trending_global": [("cat", 5)],
    "daily_top_keyword_by_country": [
        ("01.02", "GB", "fish", None), ("01.02", "US", "cat", 20), ("31.01", "GB", "dog", 17),
        ("31.01", "US", "cat", 70)],
    "daily_top_keyword_global": [("01.02", "cat", 20), ("31.01", "cat", 80)],
}
