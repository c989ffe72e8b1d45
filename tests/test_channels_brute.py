"""Channel, chart and reach jobs against plain-Python versions over whole tables."""

import datetime as dt
import itertools
import math
import os
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tests.compare import normalise, spark_rows
from trendlens import jobs
from trendlens.plans.channels import level_shifts

DAY = dt.timedelta(days=1)
UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def read(folder, table, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"SELECT DISTINCT {columns} FROM '{folder}/{table}.parquet'").fetchall()


def day_of(text):
    if text and re.fullmatch(r"\d\d\.\d\d\.\d\d", text):
        year, day, month = map(int, text.split("."))
        try:
            return dt.date(2000 + year, month, day)
        except ValueError:
            return None
    return None


@pytest.fixture(scope="module")
def rows(folder):
    """country, video, channel, day, category, views of rows with a usable video id."""
    found = read(folder, "trending_rows", "source_file[:2], video_id, channel_title, trending_date, category_id, views")
    return [(c, v, ch, day_of(d), cat, n) for c, v, ch, d, cat, n in found]


@pytest.fixture(scope="module")
def known(rows):
    return [r for r in rows if r[1] not in (None, "#NAME?")]


def stays_of(days):
    days, found = sorted(days), []
    for day in days:
        if found and found[-1][1] == day - DAY:
            found[-1][1] = day
        else:
            found.append([day, day])
    return found


def test_reupload_origin(spark, folder):
    titles = defaultdict(dict)
    for channel, title, at in read(folder, "channel_uploads", "channel_title, title, published_at"):
        if None not in (channel, title, at):
            key = title.lower()
            titles[channel][key] = min(at, titles[channel].get(key, at))
    links = []
    for a, b in itertools.combinations(sorted(titles), 2):
        common = titles[a].keys() & titles[b].keys()
        if len(common) >= 3:
            later, earlier, title = min((max(titles[a][t], titles[b][t]), min(titles[a][t], titles[b][t]), t) for t in common)
            copier, source = (a, b) if titles[a][title] > titles[b][title] else (b, a)
            links.append((later, earlier, copier, source, len(common)))
    group, kept = {c: c for c in titles}, []
    for later, _, copier, source, n in sorted(links):
        a, b = group[copier], group[source]
        if a != b:
            group = {c: min(a, b) if g in (a, b) else g for c, g in group.items()}
            kept.append((copier, source, later, n))
    expected = [(copier, source, later.astimezone(UTC), n, group[copier]) for copier, source, later, n in kept]
    got = [(*r[:2], r[2].astimezone(UTC), *r[3:]) for r in jobs.reupload_origin(spark, folder).collect()]
    assert len(expected) > 0 and normalise(got) == normalise(expected)


def test_upload_before_trend(spark, folder, known):
    first, uploads = {}, defaultdict(list)
    for _, video, channel, day, *_ in known:
        if channel is not None and day:
            first[video, channel] = min(day, first.get((video, channel), day))
    for video, channel, at in read(folder, "channel_uploads", "video_id, channel_title, published_at"):
        if channel is not None and at is not None:
            uploads[channel].append((at.astimezone(UTC), video))
    expected = []
    for (video, channel), day in first.items():
        start = dt.datetime.combine(day, dt.time(), UTC)
        at, upload = min(((-at.timestamp(), at, v) for at, v in uploads[channel] if at < start), key=lambda u: (u[0], u[2]), default=(0, None, None))[1:]
        expected.append((video, channel, day, upload, at, at and (day - at.date()).days))
    got = [(*r[:4], r[4] and r[4].astimezone(UTC), r[5]) for r in jobs.upload_before_trend(spark, folder).collect()]
    assert any(r[3] for r in expected) and normalise(got) == normalise(expected)


def test_chart_survival(spark, folder, known):
    days = defaultdict(set)
    for country, video, _, day, *_ in known:
        if day:
            days[country, video].add(day)
    last, stays = {}, defaultdict(list)
    for (country, _), own in days.items():
        last[country] = max(last.get(country, dt.date.min), *own)
        stays[country] += stays_of(own)
    expected = []
    for country, own in stays.items():
        lengths, chance = [((b - a).days + 1, b < last[country]) for a, b in own], 1.0
        for n in range(1, max(lengths)[0] + 1):
            at_risk, ended = sum(k >= n for k, _ in lengths), sum(k == n and over for k, over in lengths)
            chance *= 1 - ended / at_risk
            expected.append((country, n, at_risk, ended, chance))
    assert spark_rows(jobs.chart_survival(spark, folder)) == normalise(expected)


def test_channel_peak_overlap(spark, folder, known):
    on_chart = defaultdict(set)
    for _, video, channel, day, *_ in known:
        if channel is not None and day:
            on_chart[channel, day].add(video)
    counts = defaultdict(dict)
    for (channel, day), videos in on_chart.items():
        counts[channel][day] = len(videos)
    expected = []
    for channel, own in counts.items():
        peak = max(own.values())
        start = end = min(d for d, n in own.items() if n == peak)
        while own.get(end + DAY) == peak:
            end += DAY
        expected.append((channel, peak, start, end))
    assert spark_rows(jobs.channel_peak_overlap(spark, folder)) == normalise(expected)


def test_reach_over_any_days(spark, folder, known):
    seen = defaultdict(lambda: (set(), set()))
    for country, video, channel, day, *_ in known:
        if day:
            for c in (country, None):
                seen[c, day][0].add(video)
                seen[c, day][1].update({channel} - {None})
    got = {tuple(r[:3]): r[3:] for r in jobs.reach_over_any_days(spark, folder).collect()}
    assert set(got) == {(*key, n) for key in seen for n in (7, 28)}
    for (country, last, n), estimates in got.items():
        for i, estimate in enumerate(estimates):
            exact = len(set().union(*(seen[country, last - k * DAY][i] for k in range(n) if (country, last - k * DAY) in seen)))
            assert abs(estimate - exact) <= 0.05 * exact


def distance(a, b, most):
    """Edit distance, or ``most`` + 1 if it is larger."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        if min(row) > most:
            return most + 1
    return row[-1]


def test_impostor_channels(spark, folder):
    names = {r[0] for t in ("trending_rows", "channel_uploads") for r in read(folder, t, "channel_title") if r[0] and len(r[0]) >= 8}
    pairs = ((a, b, distance(a, b, 2)) for a, b in itertools.combinations(sorted(names), 2))
    assert spark_rows(jobs.impostor_channels(spark, folder)) == normalise(p for p in pairs if p[2] <= 2)


def test_impostors_of_made_up_names(spark, tmp_path):
    """Made-up names: an inserted, a deleted and a replaced letter, swapped letters, a short name and a repeated one."""
    names = ["Daily News", "Daily  News", "Daly News", "Dialy News", "Daily Newz!", "daily news", "News", "Newz", "Daily News", "Ünïcode 1", "Unicode 1"]
    for table in ("trending_rows", "channel_uploads"):
        spark.createDataFrame([(n,) for n in names] + [(None,)], "channel_title string").write.parquet(f"{tmp_path}/{table}.parquet")
    expected = [(a, b, distance(a, b, 2)) for a, b in itertools.combinations(sorted({n for n in names if len(n) > 7}), 2)]
    assert spark_rows(jobs.impostor_channels(spark, str(tmp_path))) == normalise(p for p in expected if p[2] <= 2)


def test_category_paths(spark, folder, rows):
    reached = defaultdict(dict)
    for _, _, channel, day, category, _ in rows:
        if None not in (channel, day, category):
            reached[channel][category] = min(day, reached[channel].get(category, day))
    counts = defaultdict(int)
    for own in reached.values():
        paths = [()]
        for day, category in sorted((d, c) for c, d in own.items()):
            paths += [(*p, (day, category)) for p in paths if not p or p[-1][0] < day]
        for path in paths:
            counts[">".join(str(c) for _, c in path)] += len(path) > 1
    needed = max(3, math.ceil(len(reached) / 1000))
    expected = [(path, path.count(">") + 1, n) for path, n in counts.items() if n >= needed]
    assert spark_rows(jobs.channel_category_paths(spark, folder)) == normalise(expected)


def test_next_country_is_no_worse_than_popularity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    reached = defaultdict(dict)
    for country, channel, text in read(folder, "trending_rows", "source_file[:2], channel_title, trending_date"):
        if channel is not None and (day := day_of(text)):
            reached[channel][country] = min(day, reached[channel].get(country, day))
    hidden, seen = {}, {}
    for channel, own in reached.items():
        order = [c for _, c in sorted((d, c) for c, d in own.items())]
        if len(order) >= 3:
            hidden[channel] = order.pop()
        seen[channel] = order
    popular = sorted({c for own in seen.values() for c in own}, key=lambda c: -sum(c in own for own in seen.values()))
    usual = sum(hidden[ch] in [c for c in popular if c not in seen[ch]][:3] for ch in hidden)
    suggested = defaultdict(list)
    for channel, number, country in sorted(map(tuple, jobs.next_country_for_channel(spark, folder).collect())):
        suggested[channel].append(country)
        assert number == len(suggested[channel]) <= 3 and country not in seen[channel]
    assert set(suggested) <= set(hidden)
    assert sum(hidden[ch] in suggested[ch] for ch in hidden) >= usual - 0.02 * len(hidden)


def test_level_shifts_cost_least():
    """Against all ways to cut short made-up series."""
    rng = np.random.default_rng(3)
    for _ in range(60):
        y = rng.normal(size=12) + 3 * (np.arange(12) >= rng.integers(1, 12))
        penalty = rng.choice([0.5, 2.0, 8.0])
        cost = lambda cuts: sum(((p - p.mean()) ** 2).sum() for p in np.split(y, cuts)) + penalty * len(cuts)
        ways = [c for k in range(4) for c in itertools.combinations(range(1, 12), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, 12)))]
        assert level_shifts(y, 3, penalty) == list(min(ways, key=cost))


def test_channel_gain_shifts(spark, folder, known):
    """Days and levels follow from each channel's own series of gains."""
    peaks, owner = {}, {}
    for country, video, channel, day, _, views in known:
        if channel is not None:
            owner[video] = min(channel, owner.get(video, channel))
        if day:
            key = country, video, day
            peaks[key] = max((v for v in (views, peaks.get(key)) if v is not None), default=None)
    gains, before = defaultdict(int), {}
    for (country, video, day), views in sorted(peaks.items()):
        last = before.get((country, video))
        if last is not None and views is not None and video in owner:
            gains[owner[video], day] += views - last
        before[country, video] = views
    series = defaultdict(list)
    for (channel, day), gain in sorted(gains.items()):
        series[channel].append((day, math.log1p(max(gain, 0))))
    expected = []
    for channel, own in series.items():
        y = np.array([v for _, v in own])
        usual = np.mean(np.diff(y) ** 2) / 2 if len(y) > 1 else 0
        cuts = level_shifts(y, 7, 3 * usual * math.log(len(y)))
        means = [p.mean() for p in np.split(y, cuts)]
        expected += [(channel, own[c][0], a, b) for c, a, b in zip(cuts, means, means[1:])]
    assert spark_rows(jobs.channel_gain_shifts(spark, folder)) == normalise(expected)
