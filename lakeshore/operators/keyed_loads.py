"""Apply an ordered sequence of keyed loads to lake tables, declaratively.

Each load writes one file's rows into one table, keyed by ``time``:

* a time already in the table takes the load's values (nulls included), on
  every row that holds it;
* a new time is inserted, repeated rows of it included;
* other rows stay; nothing is deleted;
* a load that repeats a time which the table already holds fails whole.

Running loads one after another does not scale (a table can receive thousands
of versions, and one table can hold a large share of all rows). The same final
state follows from two observations:

1. A time's rows are inserted by the *first* applied load that holds it, and
   their values come from the *last* applied load that holds it. Both are
   ``min``/``max`` aggregates over (table, time), after one shuffle of the rows. Only
   times that the first load repeats need a look at its rows again.
2. Only loads that repeat a time can fail. A load without repeated times
   ("safe") always applies. A repeating ("risky") load fails exactly when an
   earlier applied load holds one of its repeated times. These few times are singled
   out first. Risky loads are settled in rounds, each of which looks at the earliest
   applied and the earliest undecided load of every repeated time.
   A round decides at least the earliest undecided load of every table, and only
   loads that share a repeated time wait for each other, so rounds are few.

Inputs
------
``loads``: one row per load with ``load_id`` (unique), ``ord`` (a struct that
orders loads; unique), ``file_id``, ``dataset``, ``table_name`` and any extra
columns to carry (``container``, ``load_time``...). Only loads that passed
routing and header checks should be given.

``rows``: parsed, non-quarantined rows: ``file_id``, ``line_no``, ``time``
(never null) and the value columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.numbering import number_rows
from lakeshore.session import kept, sent_if_few

TABLE_KEY = ["dataset", "table_name"]
TIME_KEY = ["dataset", "table_name", "time"]


@dataclass
class Repeats:
    """What files repeat: ``times`` has ``file_id`` and ``time`` of the times that several
    rows of one file hold, ``rows`` these rows. Both are few next to all rows, and are
    the same whichever loads the files take part in."""

    times: DataFrame
    rows: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda df, _: kept(df)) -> "Repeats":
        """Find them in ``rows``. ``keep`` computes a named part once for all who read it."""
        # Numbers are dealt and grouped faster than texts. Times that only share a hash are
        # told apart afterwards, among few rows.
        alike = F.xxhash64("time").alias("alike")
        often = kept(rows.select("file_id", alike).repartition("file_id", "alike").groupBy("file_id", "alike").count().where("count > 1"))
        found = kept(rows.select("*", alike).join(sent_if_few(often), ["file_id", "alike"], "left_semi").drop("alike"))
        times = keep(found.groupBy("file_id", "time").count().where("count > 1").drop("count"), "repeated_times")
        return cls(times, keep(found.join(times, ["file_id", "time"], "left_semi"), "repeated_rows"))


def resolve_failures(loads: DataFrame, rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``load_id`` and ``applied`` for every load (false when it failed because
    it repeated a time that its table already held)."""
    keyed = loads.select("load_id", "ord", "file_id", *TABLE_KEY)
    rep = kept(keyed.join(repeated, "file_id").select("load_id", "ord", *TIME_KEY))
    # Only times that some load repeats matter, so few rows are left of this join.
    wanted = kept(rep.select(*TIME_KEY).distinct())
    held = rows.select("file_id", "time").join(sent_if_few(keyed), "file_id").join(sent_if_few(wanted), TIME_KEY, "left_semi")
    risky = rep.select("load_id").distinct().withColumn("risky", F.lit(True))
    status = keyed.select("load_id").join(risky, "load_id", "left").select(
        "load_id", F.when(F.col("risky").isNull(), F.lit(True)).alias("applied")
    )
    return _settle(status, rep, kept(held.select("load_id", "ord", *TIME_KEY).distinct()))


def _settle(status: DataFrame, rep: DataFrame, held: DataFrame) -> DataFrame:
    """Decide undecided risky loads. ``rep`` has the times that they repeat, ``held`` all
    loads holding these times. A load fails when the earliest applied load of such
    a time comes before it, and applies when no earlier load of its times is undecided."""
    status = kept(status)
    while not status.where(F.col("applied").isNull()).isEmpty():
        earliest = held.join(status, "load_id").groupBy(*TIME_KEY).agg(
            F.min(F.when(F.col("applied"), F.col("ord"))).alias("first_applied"),
            F.min(F.when(F.col("applied").isNull(), F.col("ord"))).alias("first_open"),
        )
        verdict = rep.join(earliest, TIME_KEY).groupBy("load_id").agg(
            F.max(F.coalesce(F.col("first_applied") < F.col("ord"), F.lit(False))).alias("fails"),
            F.max(F.coalesce(F.col("first_open") < F.col("ord"), F.lit(False))).alias("waits"),
        )
        decided = F.when(F.col("fails"), F.lit(False)).when(~F.col("waits"), F.lit(True))
        status = kept(
            status.join(verdict, "load_id", "left").select("load_id", F.coalesce("applied", decided).alias("applied"))
        )
    return status


def ranked(loads: DataFrame) -> DataFrame:
    """Replace a composite ``ord`` by its rank (1, 2, ...) among all loads.

    Loads are one row per file, and ranking them once with the distributed
    numbering lets every later min/max over ``ord`` use fixed-width hash
    aggregation instead of sorting rows by a struct.
    """
    if dict(loads.dtypes)["ord"] in ("bigint", "int"):
        return loads
    return number_rows(loads, [F.col("ord")], "_rank").drop("ord").withColumnRenamed("_rank", "ord")


def single_rows(per_time: DataFrame, value_columns: tuple[str, ...]) -> DataFrame:
    """The final rows of times that a single row holds."""
    return per_time.select(
        *TIME_KEY, *[F.col(f"last_{c}").alias(c) for c in value_columns],
        F.col("first_line_no").alias("line_no"), F.col("first_load_id").alias("load_id"), "last_load_id",
    )


@dataclass
class KeyedLoads:
    """The outcome of applying ``loads`` in ``ord`` order; see module doc."""

    loads: DataFrame
    rows: DataFrame
    repeats: Repeats | None = None  # of the rows; found when they are needed, if not given
    value_columns: tuple[str, ...] = ("tavg", "tmin", "tmax", "prcp")

    def __post_init__(self) -> None:
        self.loads = ranked(self.loads)

    @cached_property
    def count(self) -> int:
        """How many loads there are."""
        return self.loads.count()

    @cached_property
    def repeated(self) -> Repeats:
        """The times that a loaded file repeats, and their rows."""
        return self.repeats or Repeats.of(self.rows.join(self.loads.select("file_id"), "file_id", "left_semi"))

    @cached_property
    def status(self) -> DataFrame:
        """Every load with ``applied``."""
        status = self.loads.join(resolve_failures(self.loads, self.rows, self.repeated.times), "load_id")
        return kept(status)

    @cached_property
    def applied_rows(self) -> DataFrame:
        """Rows written by applied loads, tagged with their load."""
        applied = self.status.where("applied").drop("applied")
        return self.rows.join(sent_if_few(applied, self.count), "file_id")

    @cached_property
    def per_time(self) -> DataFrame:
        """Per (table, time): first and last applied load holding it, the last
        load's values (``last_<column>``), the number of rows the first load inserted
        and the line of the first of them. A load that repeats a time can only be its
        first, so the last values of such a time count where a later load holds it."""
        # Rows are dealt by time once, under the number of their table's first load. What a
        # load says about itself is looked up for the result.
        applied = self.status.where("applied")
        first_of_table = F.min("ord").over(Window.partitionBy(*TABLE_KEY))
        numbered = kept(applied.select("file_id", "ord", "load_id", *TABLE_KEY, first_of_table.alias("table_no")))
        rows = self.rows.join(sent_if_few(numbered.select("file_id", "ord", "table_no"), self.count), "file_id")
        rows = rows.select("table_no", "time", "ord", "line_no", *self.value_columns)
        per_time = rows.repartition("table_no", "time").groupBy("table_no", "time").agg(
            F.min("ord").alias("first_ord"),
            F.min_by("line_no", "ord").alias("first_line_no"),
            F.max("ord").alias("last_ord"),
            *[F.max_by(c, "ord").alias(f"last_{c}") for c in self.value_columns],
        ).drop("table_no")
        first = numbered.select(
            F.col("ord").alias("first_ord"), F.col("load_id").alias("first_load_id"), F.col("file_id").alias("first_file_id"), *TABLE_KEY
        )
        last = numbered.select(F.col("ord").alias("last_ord"), F.col("load_id").alias("last_load_id"))
        per_time = per_time.join(sent_if_few(first, self.count), "first_ord").join(sent_if_few(last, self.count), "last_ord")
        repeats = kept(self.repeated.rows.groupBy(F.col("file_id").alias("first_file_id"), "time").agg(
            F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_of_copies")
        ))
        return per_time.join(sent_if_few(repeats), ["first_file_id", "time"], "left").withColumns(
            {"copies": F.coalesce("copies", F.lit(1)), "first_line_no": F.coalesce("first_of_copies", "first_line_no")}
        ).drop("first_of_copies")

    @cached_property
    def lake(self) -> DataFrame:
        """Final rows: each row of the first applied load holding its time,
        with values of the last applied load holding it."""
        return self.lake_of_times(self.per_time, sent_if_few(self.repeated.rows))

    def lake_of_times(self, per_time: DataFrame, repeated: DataFrame) -> DataFrame:
        """The final rows of some of the times, with the rows that files repeat."""
        copies = repeated.select(
            F.col("file_id").alias("first_file_id"), "time", "line_no", *self.value_columns, F.lit(True).alias("copy")
        )
        joined = per_time.join(copies, ["first_file_id", "time"], "left")
        own = F.col("copy") & (F.col("last_ord") == F.col("first_ord"))
        vals = [F.when(own, F.col(c)).otherwise(F.col(f"last_{c}")).alias(c) for c in self.value_columns]
        line = F.coalesce("line_no", "first_line_no").alias("line_no")
        return joined.select(*TIME_KEY, *vals, line, F.col("first_load_id").alias("load_id"), "last_load_id")

    @cached_property
    def changes(self) -> DataFrame:
        """How many rows each applied load ``inserted``, and how many rows that its table
        held it ``updated``. Loads without rows are left out."""
        per_load = self.applied_rows.groupBy("load_id", "ord", *TIME_KEY).agg(F.count(F.lit(1)).alias("n"))
        first = self.per_time.select(*TIME_KEY, "first_ord", "copies")
        return per_load.join(first, TIME_KEY).groupBy("load_id").agg(
            F.sum(F.when(F.col("first_ord") == F.col("ord"), F.col("n")).otherwise(0)).alias("inserted"),
            F.sum(F.when(F.col("first_ord") < F.col("ord"), F.col("copies")).otherwise(0)).alias("updated"),
        )

    @cached_property
    def tables(self) -> DataFrame:
        """One row per table that exists: the applied loads grouped by table
        with the first load's columns (``first``)."""
        applied = self.status.where("applied")
        carry = [c for c in applied.columns if c not in ("applied", *TABLE_KEY)]
        return applied.groupBy(*TABLE_KEY).agg(
            F.min_by(F.struct(*carry), "ord").alias("first"),
            F.count(F.lit(1)).alias("loads"),
            F.max_by(F.struct(*carry), "ord").alias("last"),
        )
