"""Whitespace, line-ending and byte-order-mark handling for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns...), reading it once."""
    return F.trim(c, F.lit(" \t\n\x0b\f\r"))


def drop_cr(c: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF endings)."""
    return F.when(c.contains("\r"), F.regexp_replace(c, r"\r$", "")).otherwise(c)


def drop_bom(c: Column) -> Column:
    """Drop a leading UTF-8 byte-order mark."""
    return F.regexp_replace(c, "^\ufeff", "")


def is_blank(c: Column) -> Column:
    """True for empty or white-space-only text."""
    # Text that starts with a visible ASCII sign, the common case, needs no pattern.
    return ~c.between("!", "~") & c.rlike(r"^\s*$")


def cut(c: Column, width: int) -> Column:
    """First ``width`` characters (code points) of a text value."""
    return F.substring(c, 1, width)
