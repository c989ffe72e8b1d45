"""Built-in column expressions for the domain rules.

Everything here is a plain ``pyspark.sql.Column`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engagement weights: a like counts +1, a dislike -5, a comment +23, and a
# video with comments switched off loses 9999 points per row.
LIKE_WEIGHT = 1
DISLIKE_WEIGHT = -5
COMMENT_WEIGHT = 23
COMMENTS_DISABLED_PENALTY = -9999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_from_file(file_name: str | Column = "source_file") -> Column:
    """First two characters of a file name, exactly as written (no case folding)."""
    return F.substring(_col(file_name), 1, 2)


def file_name_as_written(encoded: str | Column = "_metadata.file_name") -> Column:
    """A scanned file's name as it is written on disk.

    Spark reports file names percent-encoded (a space as ``%20``). Decoding
    restores them; a literal ``+`` is protected first, since URL decoding
    would otherwise read it as a space.
    """
    return F.url_decode(F.replace(_col(encoded), F.lit("+"), F.lit("%2B")))


def engagement_components(
    like_weight: int = LIKE_WEIGHT,
    dislike_weight: int = DISLIKE_WEIGHT,
    comment_weight: int = COMMENT_WEIGHT,
    disabled_penalty: int = COMMENTS_DISABLED_PENALTY,
) -> dict[str, Column]:
    """The four score components, keyed by output column name.

    ``comments_disabled_score`` is an int: the penalty when comments are
    disabled, else 0 (also when the flag is NULL).
    """
    return {
        "likes_score": F.col("likes") * F.lit(like_weight).cast("long"),
        "dislikes_score": F.col("dislikes") * F.lit(dislike_weight).cast("long"),
        "comments_score": F.col("comment_count") * F.lit(comment_weight).cast("long"),
        "comments_disabled_score": F.when(F.col("comments_disabled"), F.lit(disabled_penalty))
        .otherwise(F.lit(0))
        .cast("int"),
    }


def engagement_score(**weights: int) -> Column:
    """Total engagement score of a row; NULL when likes, dislikes or comments are NULL."""
    c = engagement_components(**weights)
    return (
        c["likes_score"] + c["dislikes_score"] + c["comments_score"] + c["comments_disabled_score"]
    ).cast("long")


def keyword_list(tags: str | Column = "tags") -> Column:
    """Keywords of a tags string: split at every pipe, with every double quote removed.

    Pieces are kept as they are (no trimming or case folding); an empty piece
    is the keyword ''; NULL tags give NULL (so ``explode`` emits nothing).
    Removing quotes before splitting gives the same pieces as removing them
    afterwards, since a quote is never a pipe.
    """
    return F.split(F.replace(_col(tags), F.lit('"'), F.lit("")), r"\|", -1)


def trending_day(trending_date: str | Column = "trending_date") -> Column:
    """Calendar day of a ``yy.dd.mm`` trending date (year 20yy); NULL when unreadable."""
    c = _col(trending_date)
    parsed = F.to_date(F.try_to_timestamp(F.concat(F.lit("20"), c), F.lit("yyyy.dd.MM")))
    return F.when(c.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$"), parsed)
