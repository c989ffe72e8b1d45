"""The history of appearances over small made-up files with different headers."""

import datetime as dt

from trendlens.schema import FEED_COLUMNS, FEED_SCHEMA
from trendlens.sources.history import build_history, read_by_header
from trendlens.sources.trending import with_country

FILES = {
    "USvideos.csv": 'views,trending_date,video_id,views\n5,26.01.05,v1,900\n7,26.01.05,"v,2",1\n9,26.01.05,v3\n9,26.01.05,"v3,1\n\n',
    "GBvideos.csv": "video_id,trending_date,title\nv1,26.01.05,a title\nv1,,no day\n#NAME?,26.01.05,junk\n",
    "US_category_id.json": '{\n"kind": "categories, of videos"\n}',
}


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text)
    values = {"video_id": "v1", "trending_date": "26.01.05", "views": 6, "likes": 2, "title": "typed", "source_file": "USvideos.csv"}
    feed = spark.createDataFrame([tuple(values.get(c) for c in FEED_COLUMNS)] * 2, FEED_SCHEMA)
    history = build_history(with_country(feed), str(folder), str(tmp_path / "table"), str(tmp_path / "quarantine"))
    day = dt.date(2026, 5, 1)
    assert sorted((r["country"], r["video_id"], r["day"], r["title"], r["views"]) for r in history.collect()) == [
        ("GB", "v1", day, "a title", None), ("US", "v,2", day, None, 7), ("US", "v1", day, "typed", 6)]
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted(tuple(r) for r in rejected) == [("USvideos.csv", 4, "field_count"), ("USvideos.csv", 5, "bad_quote")]


def test_every_split_of_a_file_has_its_header(spark, tmp_path):
    # Made-up lines: the header comes again halfway, as in joined files, and one file names its columns below a blank line.
    header = 'likes,"video_id",views,video_id'
    lines = [header, *[f"{i},v{i},{2 * i},other" for i in range(200)], header, "7,short"]
    (tmp_path / "USvideos.csv").write_text("\n".join(lines))
    (tmp_path / "GBvideos.csv").write_text("\nvideo_id,views\nv1,5\n")
    (tmp_path / "empty.csv").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = {r["line_no"]: r for r in read_by_header(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == list(range(2, 204))
    assert all((rows[i + 2]["video_id"], rows[i + 2]["likes"], rows[i + 2]["views"]) == (f"v{i}", i, 2 * i) for i in range(200))
    assert rows[202]["video_id"] == "video_id" and rows[202]["views"] is None and rows[202]["reason"] is None
    assert rows[203]["reason"] == "field_count" and rows[203]["title"] is None


def test_files_are_scanned_for_counts_and_headers_together(spark, tmp_path):
    (tmp_path / "USvideos.csv").write_text("video_id,views\nv1,5\n")
    plan = read_by_header(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 2
    # A column's place is looked up for each file split, below the join, and not for each line.
    assert "array_position" not in plan.split("BroadcastHashJoin")[0]
