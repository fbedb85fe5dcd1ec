"""JSON helpers over Spark's variant type.

Documents are parsed once with ``try_parse_json`` (null when malformed). Paths
are read with ``try_variant_get``: keys are case-sensitive, a missing path gives
SQL null, and an explicit JSON null gives a variant null, so a strict path can
tell "absent" from "null".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.text import drop_bom, strip_ws

NUMERIC_VARIANTS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def document_text(doc: Column) -> Column:
    return strip_ws(drop_bom(doc))


def parse_document(doc: Column) -> Column:
    """Variant of a document text; byte-order mark and surrounding white space
    are ignored; null when the text is not valid JSON."""
    text = document_text(doc)
    # The parser stops after the first complete value. Text that follows it breaks an
    # object or an array around it; what closes one of the two early breaks the other.
    inside = F.try_parse_json(F.concat(F.lit('{"doc":'), text, F.lit(',"end":1}')))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    whole = has_path(inside, "$.end") & listed.isNotNull()
    return F.when(whole, F.try_variant_get(inside, "$.doc", "variant"))


def elements(v: Column) -> Column:
    """A document's items: the elements of an array root, or the object root
    alone; null for any other root (a scalar)."""
    kind = F.schema_of_variant(v)
    return (
        F.when(kind.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
        .when(kind.startswith("OBJECT"), F.array(v))
    )


# What precedes a number in valid JSON (other signs and whole strings), and the number.
_NUMBER = r"""(?s)\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)(-?\d[\d.eE+-]*+)"""


def spelt_document(doc: Column) -> Column:
    """The document with its numbers as strings. A variant keeps only a number's value;
    these have its spelling, such as ``1.50``."""
    return parse_document(F.regexp_replace(document_text(doc), _NUMBER, '$1"$2"'))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_container(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def has_path(v: Column, path: str) -> Column:
    """True when the path exists, even holding an explicit null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def scalar_text(v: Column) -> Column:
    """Text of a scalar: a string's value, a number's JSON text; null for
    null, objects, arrays and booleans."""
    kind = F.schema_of_variant(v)
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string")).when(
        kind.rlike(NUMERIC_VARIANTS), F.to_json(v)
    )


def whole_number(v: Column) -> Column:
    """An integer, or a string that spells one, as int; null for anything else."""
    text = strip_ws(scalar_text(v))
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))


def field_text(v: Column, spelt: Column, path: str) -> Column:
    """Text of the scalar at a path of an object. ``spelt`` is the same object of
    :func:`spelt_document`, from which numbers are taken."""
    field = F.try_variant_get(v, path, "variant")
    number = F.schema_of_variant(field).rlike(NUMERIC_VARIANTS)
    return F.when(number, F.try_variant_get(spelt, path, "string")).otherwise(scalar_text(field))
