"""Standard CSV handling for single lines of text, evaluated inside the JVM.

A line is split into fields with one regular expression: a field is either a
double-quoted run (doubled quotes escape a quote) or any run of non-comma
characters. Quotes are then removed. Splitting happens per line, so a file's
lines are parsed in parallel however the lines are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.text import drop_bom, drop_cr, strip_ws

# One field, preceded by its separating comma (a comma is prepended to the line).
# The possessive marks keep the matcher from remembering every sign of a long field. The
# second form is a quoted field that never ends: it is cut at its last quote.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*|"[\s\S]*"[^,]*|[^,]*)'
_QUOTED = r'^"((?:[^"]++|"")*+)"'

# A decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# Signs of numbers and dates only, with at most one space, which is between digits. Fields of
# such lines have no quotes or white space around them, and no letters.
_PLAIN = r"^[0-9.,:/+-]*(?:(?<=[0-9]) [0-9][0-9.,:/+-]*)?\z"


def is_plain(line: Column) -> Column:
    """True for lines of bare numbers and dates, whose fields can be taken as they are."""
    return line.rlike(_PLAIN)


def _unquote(field: Column) -> Column:
    inner = F.when(field.rlike(_QUOTED), F.regexp_replace(field, _QUOTED, "$1")).otherwise(
        F.regexp_replace(field, r'^"([\s\S]*)""([^"]*)$', '$1"$2')
    )
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_csv(line: Column) -> Column:
    """Fields of one CSV line (without its line break) as array<string>.

    Lines without a quote character, the common case, take a plain split; only
    quoted lines pay for the field-matching expression.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(F.split(line, ",", -1))


def split_data_line(line: Column) -> Column:
    """Fields of a data line: trailing carriage return dropped, then split."""
    return split_csv(drop_cr(line))


def header_names(line: Column) -> Column:
    """Normalised header names: byte-order mark and carriage return dropped,
    split as CSV, each name trimmed and lower-cased."""
    return F.transform(split_csv(drop_cr(drop_bom(line))), lambda n: F.lower(strip_ws(n)))


def field_at(fields: Column, position: Column) -> Column:
    """Field at 1-based ``position``; null when the row is too short or the
    position is 0 (column absent)."""
    return F.when(position > 0, F.try_element_at(fields, position.cast("int")))


def decimal_or_null(field: Column, plain: Column | None = None) -> Column:
    """Trimmed field as a double when it is a decimal number, else null. Without letters,
    whatever reads as a double is one, so fields of ``plain`` lines need no pattern."""
    s = strip_ws(field)
    checked = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    if plain is None:
        return checked
    return F.when(plain, F.when(field != "", field.try_cast("double"))).otherwise(checked)
