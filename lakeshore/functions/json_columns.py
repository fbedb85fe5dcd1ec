"""Typed columns over JSON objects, declared as data.

A declaration says where a value stands, which type it has and whether every object must
have it. It turns into built-in Spark expressions, so a new view over documents needs no
code of its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.dates import iso_timestamp
from lakeshore.functions.json import field_text, has_path, is_container, scalar_text, whole_number
from lakeshore.functions.text import cut

_TEXT = re.compile(r"nvarchar\((max|\d+)\)", re.IGNORECASE)


@dataclass(frozen=True)
class JsonColumn:
    """One column of a view over JSON objects.

    ``type`` is ``int`` (integers of 32 bits, also quoted), ``datetime2``
    (yyyy-mm-ddTHH:MM:SS, or yyyy-mm-dd at midnight), ``nvarchar(n)`` (strings and numbers,
    cut to ``n`` characters) or ``nvarchar(max)``. Other values give null. ``path`` is
    ``$.`` and keys joined by dots, by default the column's name. With ``as_json`` the
    column holds the JSON text of an array or object, uncut, and null for anything else.
    """

    name: str
    type: str = "nvarchar(max)"
    path: str | None = None
    strict: bool = False
    as_json: bool = False

    def __post_init__(self) -> None:
        if self.type.lower() not in ("int", "datetime2") and not _TEXT.fullmatch(self.type):
            raise ValueError(f"column {self.name} has the unknown type {self.type}")

    @property
    def place(self) -> str:
        return self.path or f"$.{self.name}"

    @property
    def width(self) -> int | None:
        """The most characters that a text column holds; null without a limit."""
        limit = _TEXT.fullmatch(self.type)
        return int(limit[1]) if limit and limit[1].isdigit() and not self.as_json else None

    @property
    def sql_type(self) -> str:
        """The type of the column in a Spark table."""
        if self.as_json or _TEXT.fullmatch(self.type):
            return f"VARCHAR({self.width})" if self.width else "STRING"
        return {"int": "INT", "datetime2": "TIMESTAMP_NTZ"}[self.type.lower()]

    def refuses(self, item: Column) -> Column:
        """Whether an object lacks the path although it must have it."""
        return ~has_path(item, self.place) if self.strict else F.lit(False)

    def value(self, item: Column, spelt: Column | None = None) -> Column:
        """The column's value in an object (a variant). ``spelt`` is the same object with
        numbers as they were written; without it they have their usual form."""
        field = F.try_variant_get(item, self.place, "variant")
        if self.as_json:
            return F.when(is_container(field), F.to_json(field))
        if self.type.lower() == "int":
            return whole_number(field)
        text = scalar_text(field) if spelt is None else field_text(item, spelt, self.place)
        if self.type.lower() == "datetime2":
            return iso_timestamp(text)
        return text if self.width is None else cut(text, self.width)
