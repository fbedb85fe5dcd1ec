"""Keyed upsert of a batch into a table, and existing/new key splits.

``upsert`` follows merge-with-update-all-and-insert-all semantics:

* a target row whose key matches a source row takes every source value,
  nulls included (each target row, if the target repeats the key);
* a source row whose key matches nothing is inserted;
* unmatched target rows stay; nothing is deleted;
* a null key never matches (equality, not null-safe equality).

It is a left outer join of target to source (updates and kept rows) plus a
left anti join of source to target (inserts). Both joins keep duplicate target
keys and both let adaptive execution split a skewed key; the batch side is
broadcast when it is small enough, as decided at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@dataclass(frozen=True)
class MergeCheck:
    """What speaks against merging a source into a target."""

    missing_columns: list[str]  # of the target, that the source lacks
    lossy_columns: list[str]  # with values that the target's type can't hold
    ambiguous_keys: int  # that match the target and stand on several source rows

    def require_clean(self) -> None:
        if self.missing_columns or self.lossy_columns or self.ambiguous_keys:
            raise ValueError(f"nothing was merged: {self}")


def _conformed(target: DataFrame, source: DataFrame) -> DataFrame:
    """The source's values in the target's columns and types; null where a value doesn't fit."""
    held = {c.lower() for c in source.columns}
    return source.select(*[source[f.name].try_cast(f.dataType).alias(f.name) for f in target.schema if f.name.lower() in held])


def check_merge(target: DataFrame, source: DataFrame, keys: list[str]) -> MergeCheck:
    """Look for all problems of a merge before anything is written.

    A text fits a type that can read it. Any other value fits if it comes back unchanged, so
    1.5 doesn't fit an integer and a time of day doesn't fit a date. Columns that only the
    source has are no problem; the merge ignores them. Null keys match nothing."""
    kinds = {f.name.lower(): f.dataType for f in source.schema}
    missing = [c for c in target.columns if c.lower() not in kinds]
    lossy = {}
    for f in target.schema:
        kind = kinds.get(f.name.lower(), f.dataType)
        if kind != f.dataType:
            value, cast = source[f.name], source[f.name].try_cast(f.dataType)
            fits = cast.isNotNull() if isinstance(kind, StringType) else cast.try_cast(kind).eqNullSafe(value)
            lossy[f.name] = F.count_if(value.isNotNull() & ~fits)
    counts = source.agg(*lossy.values()).first() if lossy else ()
    ambiguous = 0
    if not {k.lower() for k in keys} & {c.lower() for c in missing}:
        repeated = _conformed(target, source).groupBy(*keys).count().where("count > 1")
        ambiguous = repeated.join(target.select(*keys), keys, "left_semi").count()
    return MergeCheck(missing, [name for name, n in zip(lossy, counts) if n], ambiguous)


def checked_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`upsert` of all of the target's columns, in its types, after :func:`check_merge`
    found no problem; otherwise a ``ValueError`` tells all of them."""
    check_merge(target, source, keys).require_clean()
    return upsert(target, _conformed(target, source), keys, [c for c in target.columns if c not in keys])


def upsert(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows of ``target`` after upserting ``source`` on ``keys``.

    ``columns`` are the value columns taken from the source on a match. The
    source must not repeat a non-null key that matches the target; use
    :func:`latest_per_key` first when it may.
    """
    marked = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    cond = [target[k] == marked[k] for k in keys]
    updated = target.join(marked, cond, "left").select(
        *[target[k] for k in keys],
        *[F.when(F.col("_hit"), F.col(f"_s_{c}")).otherwise(target[c]).alias(c) for c in columns],
    )
    inserts = source.join(target.select(*keys), [source[k] == target[k] for k in keys], "left_anti")
    return updated.unionByName(inserts.select(*keys, *columns))


def latest_per_key(source: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order``; aggregated, so a repeated
    key is reduced before the shuffle."""
    others = [c for c in source.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return source.groupBy(*keys).agg(best.alias("_r")).select(*keys, "_r.*")


def split_existing(batch: DataFrame, target: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows of ``batch`` whose key exists in ``target``, rows whose key is new)."""
    t = target.select(*keys).distinct()
    return batch.join(t, keys, "left_semi"), batch.join(t, keys, "left_anti")
