"""Relational building blocks: totals, top-k, ranking and leaderboards."""

from trendlens.operators.ranking import positions, top_k
from trendlens.operators.totals import explode_keywords, keyword_totals, totals, with_group_count, with_score

__all__ = ["explode_keywords", "keyword_totals", "positions", "top_k", "totals", "with_group_count", "with_score"]
