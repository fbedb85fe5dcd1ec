"""Weather reports against plain-Python computations over the lake rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from lakeshore.plans import weather
from tests import sequential
from tests.helpers import normalise, rows_of

LAYOUTS = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"), (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d")]


def day(t, hourly=True):
    for p, fmt in LAYOUTS:
        if re.fullmatch(p, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}) ([01]\d|2[0-3]):[0-5]\d", t)
    if hourly and m:
        try:
            return dt.date.fromisoformat(m.group(1))
        except ValueError:
            return None
    return None


def lake(folder):
    tables, _ = sequential.load_all(folder)
    return [(d, t, time, *v) for (d, t), rows in tables.items() for time, v, _ in rows]


def test_monthly_weather_summary(spark, any_dir):
    groups = defaultdict(list)
    for d, t, time, tavg, tmin, tmax, prcp in lake(any_dir):
        dd = day(time)
        if dd:
            groups[(d, t, dd.replace(day=1))].append((dd, tavg, tmin, tmax, prcp))
    expected = []
    for (d, t, m), rs in groups.items():
        vals = lambda i: [r[i] for r in rs if r[i] is not None]
        mean = lambda xs: sum(xs) / len(xs) if xs else None
        expected.append((d, t, m, len(rs), mean(vals(1)), min(vals(2), default=None), max(vals(3), default=None),
                         sum(vals(4)) if vals(4) else None, len({r[0] for r in rs if r[4] is not None and r[4] > 0})))
    got = rows_of(weather.monthly_weather_summary(spark, any_dir))
    assert [r[:4] + r[5:] for r in got] == [r[:4] + r[5:] for r in normalise(expected)]
    assert all(abs((a[4] or 0) - (b[4] or 0)) < 1e-6 for a, b in zip(got, normalise(expected)))


def test_detect_date_gaps(spark, any_dir):
    dates = defaultdict(set)
    for d, t, time, *_ in lake(any_dir):
        dd = day(time)
        if dd:
            dates[(d, t)].add(dd)
    expected = []
    for (d, t), ds in dates.items():
        s = sorted(ds)
        for a, b in zip(s, s[1:]):
            if (b - a).days > 1:
                expected.append((d, t, a + dt.timedelta(1), b - dt.timedelta(1), (b - a).days - 1))
    assert rows_of(weather.detect_date_gaps(spark, any_dir)) == normalise(expected)


def test_wet_spell_lengths(spark, any_dir):
    rainy = defaultdict(set)
    for d, t, time, tavg, tmin, tmax, prcp in lake(any_dir):
        dd = day(time)
        if dd and prcp is not None and prcp > 0:
            rainy[(d, t)].add(dd)
    expected = []
    for (d, t), ds in rainy.items():
        s = sorted(ds)
        spells, start, prev = [], s[0], s[0]
        for x in s[1:]:
            if (x - prev).days != 1:
                spells.append((start, (prev - start).days + 1))
                start = x
            prev = x
        spells.append((start, (prev - start).days + 1))
        longest = max(n for _, n in spells)
        first = min(st for st, n in spells if n == longest)
        expected.append((d, t, longest, first, len(spells)))
    assert rows_of(weather.wet_spell_lengths(spark, any_dir)) == normalise(expected)


def test_hottest_days_top_k(spark, any_dir):
    by_table = defaultdict(list)
    for d, t, time, tavg, tmin, tmax, prcp in lake(any_dir):
        if tmax is not None:
            by_table[(d, t)].append((time, tmax, tavg))
    expected = []
    for (d, t), rs in by_table.items():
        rs.sort(key=lambda r: (-r[1], r[0].encode("utf-8"), (0, -r[2]) if r[2] is not None else (1, 0)))
        expected += [(d, t, i + 1, time, tmax, tavg) for i, (time, tmax, tavg) in enumerate(rs[:3])]
    assert rows_of(weather.hottest_days_top_k(spark, any_dir)) == normalise(expected)
