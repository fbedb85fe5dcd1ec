"""Monthly batches, recovery, rollback and serving against a one-file-at-a-time loader."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from time import monotonic

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeshore.functions.text import strip_ws
from lakeshore.sources import lake_store
from tests.sequential import load_all, read, route, versions


def mean(rows):
    values = [v[0] for _, v, _ in rows if v[0] is not None]
    return sum(values) / len(values) if values else None


def months_by_hand(folder):
    """One row per month and table, from the states after each month."""
    month = lambda r: r.listed_at.to_period("M")
    listed = {r.file_id: month(r) for r, _ in versions(folder)}
    found, before = [], {}
    for now in sorted(set(listed.values())):
        tables, outcome = load_all(folder, key=lambda r: (month(r), r.staged_at, r.file_id), only=lambda r: month(r) <= now)
        names = {r.file_id: route(r.prefix, r.file_name) for r, _ in versions(folder)}
        files = Counter(
            (names[f][1].lower(), names[f][2].lower()) for f, what in outcome.items() if what == "applied" and listed[f] == now
        )
        for key, n in files.items():
            rows, old = tables[key], before.get(key, 0)
            updated = sum(listed[f] == now for _, _, f in rows[:old])
            found.append((now.to_timestamp().date(), *key, n, len(rows) - old, updated, len(rows), mean(rows)))
        before = {key: len(rows) for key, rows in tables.items()}
    return found


def test_an_existing_table_is_never_created_again(spark, tmp_path):
    rows = spark.createDataFrame([("2024-01-01", 1.0, 0.0, 2.0, None, "weather", "delhi")], lake_store.LAKE_READ_SCHEMA)
    lake_store.write_tables(rows, str(tmp_path / "lake"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        lake_store.write_tables(rows, str(tmp_path / "lake"))


def test_inner_spaces_are_read_once(spark):
    """White space within a value costs no more than other signs."""
    value = spark.range(1).select(F.concat(F.lit(" \t a"), F.repeat(F.lit(" "), 200_000), F.lit("b\r\n")).alias("v"))
    value.select(strip_ws(F.col("v"))).collect()
    began = monotonic()
    assert value.select(F.length(strip_ws(F.col("v")))).first()[0] == 200_002
    assert monotonic() - began < 2
