"""Country CSV files: a folder of comma-separated files with a header line.

The dialect: each physical line after a file's header line is one record
(a line with an unbalanced quote still gives exactly one record), and empty
lines are skipped. Fields split at commas. A field that starts with ``"``
and whose closing ``"`` (a doubled ``""`` inside stands for one ``"``) is
followed by a comma or the line end is quoted, and its value is the
unescaped text between the quotes; any other field runs to the next comma
with its quotes kept. Fields bind by position to the 14-column schema:
surplus fields are dropped, missing ones are NULL, and an empty field or
one that does not parse as its type (integer, ISO-8601 timestamp, true or
false in any case) is NULL. Every visible file in the folder is read,
whatever its extension.

Lines are read as text and numbered, so that the first line of each file is
its header whatever it holds. The fields are then cut by one regular
expression and typed by built-in casts, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.columns import country_from_file, file_name_as_written
from trendlens.schema import VIDEO_COLUMNS, VIDEO_FIELDS

# One field after its comma: a quoted value closed right before a comma or the
# line end, or plain text up to the next comma. Possessive repeats keep long
# quoted fields from filling the stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
QUOTED = r'\A"(?:[^"]++|"")*+"\z'
INTEGER = r"^[+-]?[0-9]+$"
#: ISO-8601 timestamps: seconds, their fraction and the offset from UTC may be missing.
TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def split_fields(line: Column) -> Column:
    """The line's fields as an array of strings, quoted ones unescaped."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(f.rlike(QUOTED), inner).otherwise(f)

    return F.transform(raw, unquote)


def typed_field(field: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, failed-to-parse flag) of one field; an empty field is NULL and not a failure."""
    empty = field.isNull() | (field == "")
    if isinstance(dtype, T.LongType):
        value = F.when(field.rlike(INTEGER), field.try_cast("long"))
    elif isinstance(dtype, T.TimestampType):
        # A cast reads all of these forms but for an offset right after the minutes and a comma before the fraction.
        full = F.regexp_replace(F.translate(field, ",", "."), r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
        value = F.when(field.rlike(TIMESTAMP), full.try_cast("timestamp"))
    elif isinstance(dtype, T.BooleanType):
        low = F.lower(field)
        value = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    else:
        return F.when(~empty, field), F.lit(False)
    value = F.when(~empty, value)
    return value, (~empty) & value.isNull()


def typed_columns(fields: Column) -> list[Column]:
    """The 14 typed columns bound by position from an array of fields."""
    return [typed_field(F.get(fields, i), dtype)[0].cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(VIDEO_FIELDS)]


def splits_with_header(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per split of the files whose first line has the field ``columns[0]``: its first id, line count, ``width`` and ``places``."""
    keys, fields = ["file_name", "_block"], split_fields(F.col("line"))
    # The plain search spares nearly every line the cut.
    like_header = (F.col("_block") == 0) & F.col("line").contains(columns[0]) & F.array_contains(fields, columns[0])
    # Lines that look like a header are counted apart, so that the file's first line comes out of the same pass.
    groups = raw.groupBy(*keys, F.when(like_header, fields).alias("header")).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    splits = groups.groupBy(*keys).agg(
        F.min_by("header", "_first").alias("header"), F.min("_first").alias("_first"), F.sum("_n").alias("_n"))
    header = F.first("header").over(Window.partitionBy("file_name").orderBy("_block"))
    places = [(F.array_position("header", c) - 1).cast("int") for c in columns]
    return splits.withColumn("header", header).where("header is not null").select(
        *keys, "_first", "_n", F.size("header").alias("width"),
        F.struct(*[F.when(p >= 0, p).alias(c) for c, p in zip(columns, places, strict=True)]).alias("places"))


def read_lines(spark: SparkSession, folder: str | list[str], columns: Sequence[str] = ()) -> DataFrame:
    """Every physical line of every file in ``folder`` (or a list of files) with its file name and line number.

    Only newlines end a line; the carriage return of a CRLF line end is dropped.
    Every file split is read in order by one task, so a row's position inside
    its split plus the number of lines in the file's earlier splits gives its
    line number, from 1. The split summary has one row per file split.

    With ``columns``, files whose first line lacks the first of these names are
    left out. Each line also has ``width``, the number of fields in its file's
    first line, and ``places``, the index of each column there (NULL if it is
    missing, the first if it repeats).
    """
    raw = spark.read.option("lineSep", "\n").text(folder).select(
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        file_name_as_written().alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    if columns:
        splits = splits_with_header(raw, columns)
    else:
        splits = raw.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = raw.join(F.broadcast(splits), on=["file_name", "_block"])
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long")
    return numbered.select("file_name", line_no.alias("line_no"), "line", *(["width", "places"] if columns else []))


def parse_records(lines: DataFrame) -> DataFrame:
    """Typed 14-column rows from raw data lines, keeping ``file_name``."""
    fields = lines.select(split_fields(F.col("line")).alias("_f"), "file_name")
    return fields.select(*typed_columns(F.col("_f")), "file_name")


def read_country_csv(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Read every file of ``folder`` with the fixed schema; adds ``file_name``."""
    return parse_records(read_lines(spark, folder).where("line_no > 1 and line != ''"))


def load_trending(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """The shared source of all reports: the 14 columns plus ``country`` from the file name."""
    df = read_country_csv(spark, folder)
    return df.select(*VIDEO_COLUMNS, country_from_file(F.col("file_name")).alias("country"))


def country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per country of a folder of country files (country from each file name)."""
    return load_trending(spark, folder).groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))
