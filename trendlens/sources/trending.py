"""The typed trending feed: one Parquet table per source, country from the file name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.columns import country_from_file
from trendlens.schema import FEED_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def with_country(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``country``: the first two characters of the row's source file, as written."""
    return df.withColumn("country", country_from_file(F.col(file_col)))


def read_trending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trending feed with its 16 columns plus ``country``.

    Only a projection sits on top of the scan, so column pruning and filters
    still reach the Parquet reader.
    """
    return with_country(read_table(spark, data_dir, "trending_rows").select(*FEED_COLUMNS))
