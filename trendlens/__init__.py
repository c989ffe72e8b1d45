"""trendlens: trending-video analytics on Spark.

The library turns per-country trending-video feeds into leaderboards and
operational tables: engagement scores, keyword totals, rankings of
channels, videos, categories and keywords, daily activity, streaks,
deduplication, approximate statistics, keyword graphs and streaming
monitors. Every function takes and returns Spark DataFrames (or writes
them), so Catalyst plans the work and the cluster runs it.
"""

__all__ = ["functions", "jobs", "operators", "plans", "schema", "session", "sources", "streaming"]
