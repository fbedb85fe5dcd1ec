"""Staged files as Spark sees them: routed versions, headers and parsed rows.

Every staged version (one ``file_id``) is routed to a lake table from its
prefix and name. Its line 0 is the header; the other non-blank lines are data
rows, split as CSV and mapped to the reading columns by header name, so files
with reordered, upper-case or extra columns all load alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.csv import decimal_or_null, field_at, header_names, is_plain, split_data_line
from lakeshore.functions.paths import route_columns
from lakeshore.functions.text import is_blank, strip_ws
from lakeshore.operators.keyed_loads import Repeats
from lakeshore.session import kept, sent_if_few
from lakeshore.sources import tables

# Columns every staged weather file must name in its header.
READING_COLUMNS = ["time", "tavg", "tmin", "tmax", "prcp"]
VALUE_COLUMNS = ["tavg", "tmin", "tmax", "prcp"]


@dataclass
class Staging:
    """The landing zone: the version listing and the lines of every version."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Staging":
        return cls(tables.staged_files(spark, folder), tables.file_lines(spark, folder))


def routed_files(files: DataFrame) -> DataFrame:
    """One row per version with its routing. ``dataset`` and ``table_name`` are
    lower-cased table identity; ``dataset_raw``/``table_raw`` keep the case."""
    r = route_columns(F.col("prefix"), F.col("file_name"))
    return files.select(
        "file_id", "prefix", "file_name", "size_bytes", "staged_at", "listed_at",
        r[0], F.lower(r[1]).alias("dataset"), F.lower(r[2]).alias("table_name"),
        r[1].alias("dataset_raw"), r[2].alias("table_raw"), r[5].alias("routable"),
    )


def headers(lines: DataFrame) -> DataFrame:
    """Normalised header of every version that has a line 0, with the
    1-based position of each reading column (0 when absent)."""
    h = lines.where(F.col("line_no") == 0).select("file_id", header_names(F.col("line")).alias("names"))
    pos = [F.array_position("names", c).alias(f"pos_{c}") for c in READING_COLUMNS]
    ok = F.lit(True)
    for c in READING_COLUMNS:
        ok = ok & (F.col(f"pos_{c}") > 0)
    return h.select("file_id", "names", *pos).withColumn("header_ok", ok)


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, split into CSV fields."""
    found = lines.where((F.col("line_no") > 0) & ~is_blank(F.col("line")))
    return found.select("file_id", "line_no", "line", is_plain(F.col("line")).alias("plain")).select(
        "file_id", "line_no", "plain",
        F.when(F.col("plain"), F.split("line", ",", -1)).otherwise(split_data_line(F.col("line"))).alias("fields"),
    )


def parsed_rows(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Data rows mapped to readings by header position.

    ``time`` is the trimmed text (null when absent or empty); values are doubles
    when the trimmed field is a decimal number, else null. Rows of files whose
    header lacks a reading column are still produced (with ``header_ok``
    false) so that checks can report on them.
    """
    d = data_lines(lines).join(sent_if_few(header), "file_id")
    time = field_at(F.col("fields"), F.col("pos_time"))
    time = F.when(F.col("plain"), time).otherwise(strip_ws(time))
    cols: list[Column] = [
        "file_id", "line_no", "header_ok",
        F.when(time != "", time).alias("time"),
    ]
    cols += [decimal_or_null(field_at(F.col("fields"), F.col(f"pos_{c}")), F.col("plain")).alias(c) for c in VALUE_COLUMNS]
    return d.select(*cols)


@dataclass
class ParsedStaging:
    """Routed versions with their load eligibility, and their rows."""

    files: DataFrame
    rows: DataFrame
    quarantined: DataFrame
    repeats: Repeats | None = None  # of the rows, where they are known

    @classmethod
    def of(cls, staging: Staging, keep: Callable[[DataFrame, str], DataFrame] = lambda df, _: kept(df)) -> "ParsedStaging":
        """Parse a landing zone. ``keep`` computes a named part once for all who read it."""
        # Read back small, the headers reach the lines without a shuffle of the lines.
        header = keep(headers(staging.lines).drop("names"), "headers")
        has_lines = staging.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
        files = (
            routed_files(staging.files)
            .join(has_lines, "file_id", "left")
            .join(header.select("file_id", "header_ok"), "file_id", "left")
            .withColumn(
                "problem",
                F.when(~F.col("routable"), "unroutable")
                .when(F.col("n_lines").isNull(), "no_lines")
                .when(~F.coalesce(F.col("header_ok"), F.lit(False)), "missing_columns"),
            )
            .withColumn("loadable", F.col("problem").isNull())
            .drop("header_ok")
        )
        # The parsed rows feed several joins and the failure resolution; keep
        # them rather than re-splitting lines.
        return cls.from_parts(keep(files, "files"), keep(parsed_rows(staging.lines, header), "rows"))

    @classmethod
    def from_parts(cls, files: DataFrame, rows: DataFrame, repeats: Repeats | None = None) -> "ParsedStaging":
        good = rows.where(F.col("header_ok") & F.col("time").isNotNull()).drop("header_ok")
        quarantined = rows.where(F.col("header_ok") & F.col("time").isNull()).select(
            "file_id", "line_no", F.lit("empty_time").alias("reason")
        )
        return cls(files, good, quarantined, repeats)


def parsed_staging(spark: SparkSession, folder: str) -> ParsedStaging:
    """The landing zone of ``folder`` as it is now, parsed."""
    return ParsedStaging.of(Staging.read(spark, folder))
