"""Joins whose keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more than this share of the rows are fewer than its inverse.
_SHARE = 1000


def join_counted(rows: DataFrame, found: DataFrame, keys: list[str], total: int, how: str = "inner") -> DataFrame:
    """Join ``found``, which has one row for each key and says how many (``n``) of the
    ``total`` rows share it. What is found for keys with more than a thousandth of the rows,
    fewer than a thousand keys, is sent to the rows instead of the rows to it."""
    common = F.broadcast(found.where(F.col("n") * _SHARE > total).drop("n"))
    rest = rows.join(common, keys, "left_anti").join(found.where(F.col("n") * _SHARE <= total).drop("n"), keys, how)
    return rows.join(common, keys).unionByName(rest)
