"""The CSV reader against a plain-Python parser of the dialect, on every line of the test tables."""

import datetime
import os
import re
import tempfile

import pandas as pd
import pytest

from tests.compare import data_dir
from trendlens.sources.csv_files import read_country_csv

TYPES = "ssssit" + "s" + "iiii" + "bbb"


def split(line):
    out, p, n = [], 0, len(line)
    while True:
        m = re.match(r'"((?:[^"]|"")*)"(?=,|$)', line[p:]) if p < n and line[p] == '"' else None
        if m:
            out.append(m.group(1).replace('""', '"'))
            p += m.end()
        else:
            q = line.find(",", p)
            q = n if q < 0 else q
            out.append(line[p:q])
            p = q
        if p >= n:
            return out
        p += 1
        if p == n:
            out.append("")
            return out


def convert(v, t):
    if v is None or v == "":
        return None
    if t == "s":
        return v
    if t == "i":
        return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 else None
    if t == "b":
        return {"true": True, "false": False}.get(v.lower())
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?(Z|[+-]\d{2}:\d{2})?", v):
        return None
    try:
        dt = datetime.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    return dt.astimezone(datetime.timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reader_matches_the_dialect(spark, scale):
    lines = pd.read_parquet(os.path.join(data_dir(scale), "trending_csv_lines.parquet"))
    lines = lines.sort_values(["file_name", "line_no"])
    folder = tempfile.mkdtemp(prefix="trendlens-dialect-")
    expected = {}
    for name, group in lines.groupby("file_name"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(group["line"]))
        records = [split(line) for no, line in zip(group["line_no"], group["line"]) if no > 1 and line != ""]
        expected[name] = [tuple(convert(r[i] if i < len(r) else None, TYPES[i]) for i in range(14))
                          for r in records]
    got = {}
    for row in read_country_csv(spark, folder).collect():
        got.setdefault(row["file_name"], []).append(tuple(row)[:14])
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in expected.items()}


def reason(line):
    if line.count('"') % 2 == 1:
        return "bad_quote"
    fields = split(line)
    if len(fields) != 14:
        return "field_count"
    if any(f != "" and convert(f, t) is None for f, t in zip(fields, TYPES)):
        return "bad_value"
    return None


def test_strict_loader_matches_the_dialect(spark, scratch):
    from trendlens.sources.validated import load_validated

    lines = pd.read_parquet(os.path.join(data_dir("sf0.01"), "trending_csv_lines.parquet"))
    lines = lines.sort_values(["file_name", "line_no"])
    folder = tempfile.mkdtemp(prefix="trendlens-strict-")
    expected, valid = {}, 0
    for name, group in lines.groupby("file_name"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(group["line"]))
        for no, line in zip(group["line_no"], group["line"]):
            if no > 1 and line != "":
                why = reason(line)
                if why:
                    expected[(name, int(no))] = why
                else:
                    valid += 1
    quarantine = load_validated(spark, folder, f"{scratch}/strict-valid", f"{scratch}/strict-bad")
    assert {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()} == expected
    assert spark.read.parquet(f"{scratch}/strict-valid").count() == valid
