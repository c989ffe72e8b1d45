"""The CSV dialect, the country from the file name, and the strict loader."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trendlens.sources.csv_files import country_counts, load_trending, read_country_csv
from trendlens.sources.validated import load_validated, read_lines

HEADER = ("video_id,trending_date,title,channel_title,category_id,publish_time,tags,views,likes,dislikes,"
          "comment_count,comments_disabled,ratings_disabled,video_error_or_removed")


def row(vid="v1", title="t", tags="a|b", views="10", likes="2", extra=""):
    return f"{vid},26.05.01,{title},Chan,22,2026-01-02T03:04:05.000Z,{tags},{views},{likes},1,3,False,FALSE,true{extra}"


def write_folder(files: dict[str, list[str]]) -> str:
    folder = tempfile.mkdtemp(prefix="trendlens-csv-")
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    return folder


# Made-up country files covering the dialect's odd cases.
FILES = {
    "USvideos.csv": [
        HEADER,
        row(),
        row(vid="v2", title='"a,""b"""', tags='"x"|"y z"|"w"'),
        row(vid="v3", views="1.2M", likes="yes"),
        row(vid="v4") + ",extra,fields",
        "v5,26.05.01,short",
        "",
        row(vid="v6", title='"open title'),
        row(vid="v7", tags='"a"|"b,c"|"d"'),
    ],
    "usvideos_old.csv": [HEADER, row(vid="u1")],
    "GB_category_id.json": ['{', '  "kind": "categoryList"', '}'],
}


@pytest.fixture(scope="module")
def folder():
    return write_folder(FILES)


def by_id(df):
    return {r["video_id"]: r for r in df.collect()}


def test_dialect(spark, folder):
    rows = by_id(read_country_csv(spark, folder))
    assert rows["v1"]["views"] == 10 and rows["v1"]["comments_disabled"] is False
    assert rows["v1"]["ratings_disabled"] is False and rows["v1"]["video_error_or_removed"] is True
    assert rows["v2"]["title"] == 'a,"b"'
    assert rows["v2"]["tags"] == '"x"|"y z"|"w"'
    assert rows["v3"]["views"] is None and rows["v3"]["likes"] is None and rows["v3"]["dislikes"] == 1
    assert rows["v4"]["video_error_or_removed"] is True
    assert rows["v5"]["title"] == "short" and rows["v5"]["views"] is None
    assert rows["v7"]["tags"] == '"a"|"b'
    assert str(rows["v1"]["publish_time"]) == "2026-01-02 03:04:05"


def test_every_file_counts_and_country_is_the_prefix(spark, folder):
    counts = {r["country"]: r["n_rows"] for r in country_counts(spark, folder).collect()}
    # Blank lines are skipped, JSON lines become rows, the lower-case prefix is its own country.
    assert counts == {"US": 7, "us": 1, "GB": 2}
    assert set(load_trending(spark, folder).columns) >= {"country", "tags"}


def test_line_numbers_survive_split_files(spark):
    lines = [HEADER] + [row(vid=f"v{i}") for i in range(400)]
    folder = write_folder({"CAvideos.csv": lines})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {r["line_no"]: r["line"] for r in read_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_validated_split(spark, folder, scratch):
    quarantine = load_validated(spark, folder, f"{scratch}/valid", f"{scratch}/quarantine")
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert reasons[("USvideos.csv", 4)] == "bad_value"
    assert reasons[("USvideos.csv", 5)] == "field_count"
    assert reasons[("USvideos.csv", 6)] == "field_count"
    assert reasons[("USvideos.csv", 8)] == "bad_quote"
    assert reasons[("USvideos.csv", 9)] == "field_count"
    assert ("USvideos.csv", 2) not in reasons and ("USvideos.csv", 3) not in reasons
    valid = spark.read.parquet(f"{scratch}/valid")
    assert sorted(r["video_id"] for r in valid.collect()) == ["u1", "v1", "v2"]
    assert valid.where(F.col("video_id") == "v2").first()["title"] == 'a,"b"'
    # Every non-empty data line lands in exactly one of the two outputs.
    data_lines = sum(1 for lines in FILES.values() for line in lines[1:] if line != "")
    assert valid.count() + quarantine.count() == data_lines


def test_file_names_as_written(spark):
    # Made-up files whose names Spark would report percent-encoded.
    folder = write_folder({"B two.csv": [HEADER, row()], "C+x.csv": [HEADER, row()], "_hidden.csv": [HEADER, row()]})
    got = sorted(r["file_name"] for r in read_country_csv(spark, folder).collect())
    assert got == ["B two.csv", "C+x.csv"]
    assert sorted(r["country"] for r in load_trending(spark, folder).collect()) == ["B ", "C+"]


def test_unbalanced_and_unquoted_fields_follow_the_comma_rule(spark):
    # Made-up lines: a field opening with a quote that never closes right before
    # a comma is plain text up to the next comma, so later fields still parse.
    folder = write_folder({"FRvideos.csv": [
        HEADER,
        row(vid="w1", tags='"x"|y|"z w"'),
        'w2,26.05.01,"open title,Chan,22,2026-01-02T03:04:05.000Z,t,10,1,1,1,False,False,False',
    ]})
    rows = by_id(read_country_csv(spark, folder))
    assert rows["w1"]["tags"] == '"x"|y|"z w"' and rows["w1"]["views"] == 10
    assert rows["w2"]["title"] == '"open title' and rows["w2"]["channel_title"] == "Chan"
    assert rows["w2"]["views"] == 10


def test_odd_lines_keep_their_place(spark):
    """Made-up lines: empty first fields, blanks, a blank header, carriage returns and very long fields."""
    long = "x" * 200_000
    folder = write_folder({
        "FRvideos.csv": ["", row(vid=""), "   ", row(vid="c1", title="a\rb"), row(vid="c2", title=f'"{long},""y"""')],
        "DEvideos.csv": [HEADER + "\r", row(vid="d1") + "\r"],
    })
    rows = by_id(read_country_csv(spark, folder))
    assert set(rows) == {None, "   ", "c1", "c2", "d1"}
    assert rows[None]["title"] == "t" and rows[None]["views"] == 10
    assert rows["c1"]["title"] == "a\rb" and rows["c2"]["title"] == f'{long},"y"'
    assert rows["d1"]["video_error_or_removed"] is True


def test_timestamps_of_every_iso_form(spark):
    forms = {
        "2026-01-02T03:04:05.123456Z": (3, 4, 5, 123456), "2026-01-02T03:04:05.5Z": (3, 4, 5, 500000), "2026-01-02T03:04Z": (3, 4, 0, 0),
        "2026-01-02T03:04:05+0100": (2, 4, 5, 0), "2026-01-02T03:04+01:00": (2, 4, 0, 0), "2026-01-02T03:04:05-03": (6, 4, 5, 0),
        "2026-01-02T03:04:05": (3, 4, 5, 0), "2026-01-02T03:04": (3, 4, 0, 0), "2026-01-02T03:04:05.000Z": (3, 4, 5, 0),
        "2026-01-02": None, "2026-02-30T03:04:05Z": None, "2026-01-02T25:04:05Z": None, "yesterday": None,
    }
    lines = [f"t{i},26.05.01,t,c,22,{form},a,1,1,1,1,False,False,False" for i, form in enumerate(forms)]
    rows = by_id(read_country_csv(spark, write_folder({"FRvideos.csv": [HEADER, *lines]})))
    for i, expected in enumerate(forms.values()):
        at = rows[f"t{i}"]["publish_time"]
        assert (at and (at.hour, at.minute, at.second, at.microsecond)) == expected
