"""Column expressions shared by every job."""

from trendlens.functions.columns import (
    country_from_file,
    engagement_components,
    engagement_score,
    file_name_as_written,
    keyword_list,
    trending_day,
)

__all__ = [
    "country_from_file",
    "engagement_components",
    "engagement_score",
    "file_name_as_written",
    "keyword_list",
    "trending_day",
]
