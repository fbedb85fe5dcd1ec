"""Audits of loads and climate normals against the one-file-at-a-time loader."""

import statistics
from collections import defaultdict

from lakeshore.plans import weather
from tests.test_weather import day, lake


def test_station_climate_normals(spark, small_dir):
    months = defaultdict(lambda: ([], [], []))
    for dataset, table, time, *values in lake(small_dir):
        if day(time):
            for seen, value in zip(months[dataset, table, day(time).month], values):
                seen += [value] if value is not None else []
    found = {tuple(r[:3]): r[3:] for r in weather.station_climate_normals(spark, small_dir).collect()}
    assert found.keys() == months.keys()
    for key, columns in months.items():
        for i, seen in enumerate(columns):
            count, mean, sd = found[key][3 * i : 3 * i + 3]
            assert count == len(seen)
            assert mean is None if not seen else abs(mean - statistics.mean(seen)) < 1e-6
            assert sd is None if len(seen) < 2 else abs(sd - statistics.stdev(seen)) < 1e-6
