"""One clean history of trending appearances from the typed feed and landed country files.

Country files may have their columns in any order, or lack some: each is read
by its own header line. Files without a ``video_id`` column are no country
files and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.columns import country_from_file, trending_day
from trendlens.schema import VIDEO_FIELDS
from trendlens.session import drop_table, materialize, table_location
from trendlens.sources.csv_files import read_lines, split_fields, typed_field

COUNTERS = ["views", "likes", "dislikes", "comment_count"]
DETAILS = ["title", "channel_title", "category_id", "publish_time", "tags", *COUNTERS]


def read_by_header(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Data lines of all country files: the 14 typed columns, file_name, line_no and ``reason``.

    Columns are bound by the exact names in the file's header, the first one
    if a name repeats; those that it lacks are NULL. ``reason`` is NULL for a
    good line, else ``bad_quote`` (an odd number of ``"``) or ``field_count``
    (not as many fields as the header).
    """
    lines = read_lines(spark, folder, [name for name, _ in VIDEO_FIELDS]).where("line_no > 1 and line != ''")
    rows = lines.withColumn("fields", split_fields(F.col("line")))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    reason = F.when(quotes % 2 == 1, F.lit("bad_quote")).when(F.size("fields") != F.col("width"), F.lit("field_count"))
    return rows.select(*[typed_field(F.get("fields", f"places.{name}"), dtype)[0].cast(dtype).alias(name) for name, dtype in VIDEO_FIELDS],
                       "file_name", "line_no", reason.alias("reason"))


def build_history(feed: DataFrame, folder: str | list[str], table: str, quarantine: str) -> DataFrame:
    """Write one row per (country, video_id, day) of ``feed`` and the country files to ``table`` and read it back.

    Of an appearance's rows the one with the greatest views stays, then
    likes, dislikes and comments. Rows without a readable day or a usable
    video id are left out. Rejected lines go to ``quarantine`` with their
    file name, line number and reason. Both replace what was there.
    """
    spark = feed.sparkSession
    parsed = landed = materialize(read_by_header(spark, folder), "parsed-lines")
    landed.where("reason is not null").select("file_name", "line_no", "reason").write.mode("overwrite").parquet(quarantine)
    landed = landed.where("reason is null").withColumn("country", country_from_file("file_name"))
    columns = ["country", "video_id", trending_day().alias("day"), *DETAILS]
    rows = feed.select(*columns).unionByName(landed.select(*columns)).where(
        F.col("day").isNotNull() & (F.col("video_id") != "#NAME?"))
    best = rows.groupBy("country", "video_id", "day").agg(
        F.max_by(F.struct(*DETAILS), F.struct(*COUNTERS)).alias("best"))
    best.select("country", "video_id", "day", "best.*").write.mode("overwrite").parquet(table)
    drop_table(spark, table_location(parsed))
    return spark.read.parquet(table)
