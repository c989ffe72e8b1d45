"""Readers and writers for trending-video data."""

from trendlens.sources.trending import read_table, read_trending_rows, table_path, with_country
from trendlens.sources.csv_files import country_counts, load_trending, read_country_csv

__all__ = [
    "country_counts",
    "load_trending",
    "read_country_csv",
    "read_table",
    "read_trending_rows",
    "table_path",
    "with_country",
]
