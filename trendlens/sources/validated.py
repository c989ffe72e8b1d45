"""Strict loading of country CSV files: typed rows plus a quarantine of bad lines.

Each physical line after a file's header is a record, and its fields split
as ``trendlens.sources.csv_files`` splits them.

A line's reason for quarantine, first that applies:

* ``bad_quote``   -- an odd number of ``"`` characters;
* ``field_count`` -- other than 14 fields;
* ``bad_value``   -- a non-empty field that does not parse as its type
  (integer, ISO-8601 timestamp, or true/false in any case).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.columns import country_from_file
from trendlens.schema import VIDEO_FIELDS
from trendlens.session import drop_table, materialize, table_location
from trendlens.sources.csv_files import read_lines, split_fields, typed_field


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines (no header, no empty line) with their typed columns and reason (NULL if valid)."""
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    quotes = F.length(F.col("line")) - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    parsed = data.withColumn("_f", split_fields(F.col("line")))
    typed, failed = [], []
    for i, (name, dtype) in enumerate(VIDEO_FIELDS):
        value, bad = typed_field(F.get(F.col("_f"), i), dtype)
        typed.append(value.cast(dtype).alias(name))
        failed.append(bad)
    any_failed = F.greatest(*[b.cast("int") for b in failed]) == 1
    reason = (
        F.when(quotes % 2 == 1, F.lit("bad_quote"))
        .when(F.size("_f") != len(VIDEO_FIELDS), F.lit("field_count"))
        .when(any_failed, F.lit("bad_value"))
    )
    return parsed.select("file_name", "line_no", *typed, reason.alias("reason"))


def load_validated(spark: SparkSession, folder: str, valid_path: str, quarantine_path: str) -> DataFrame:
    """Split every data line of ``folder`` into a typed table and a quarantine.

    Writes the valid records (14 columns plus ``country``) to ``valid_path``
    and ``(file_name, line_no, reason)`` of every other line to
    ``quarantine_path``, both as Parquet replacing earlier contents, and
    returns the quarantine as read back.
    """
    # Written once: each filter on the reason would cut and type every line again.
    parsed = materialize(parse_lines(read_lines(spark, folder)), "parsed-lines")
    names = [n for n, _ in VIDEO_FIELDS]
    valid = parsed.where(F.col("reason").isNull()).select(*names, country_from_file("file_name").alias("country"))
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    valid.write.mode("overwrite").parquet(valid_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    drop_table(spark, table_location(parsed))
    return spark.read.parquet(quarantine_path)
