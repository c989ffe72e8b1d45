"""Column layouts of the trending-video data."""

from pyspark.sql import types as T

# The 14 columns of a country CSV file, in file order.
VIDEO_FIELDS = [
    ("video_id", T.StringType()),
    ("trending_date", T.StringType()),
    ("title", T.StringType()),
    ("channel_title", T.StringType()),
    ("category_id", T.LongType()),
    ("publish_time", T.TimestampType()),
    ("tags", T.StringType()),
    ("views", T.LongType()),
    ("likes", T.LongType()),
    ("dislikes", T.LongType()),
    ("comment_count", T.LongType()),
    ("comments_disabled", T.BooleanType()),
    ("ratings_disabled", T.BooleanType()),
    ("video_error_or_removed", T.BooleanType()),
]

VIDEO_COLUMNS = [name for name, _ in VIDEO_FIELDS]

VIDEO_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in VIDEO_FIELDS])

# The typed feed adds two delivery columns to the CSV layout.
FEED_FIELDS = VIDEO_FIELDS + [
    ("source_file", T.StringType()),
    ("ingested_at", T.TimestampType()),
]

FEED_COLUMNS = [name for name, _ in FEED_FIELDS]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# Loaded rows: the CSV layout plus the country taken from the file name.
LOADED_COLUMNS = VIDEO_COLUMNS + ["country"]
