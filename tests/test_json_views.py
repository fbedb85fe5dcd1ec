"""Declared views over JSON documents against a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from lakeshore.functions.json_columns import JsonColumn
from lakeshore.plans import json_views
from tests import sequential

_ABSENT = object()


class _Number(str):
    """A number as it was written."""


def _parse(doc: str):
    try:
        return json.loads(doc.removeprefix("\ufeff"), parse_int=_Number, parse_float=_Number)
    except ValueError:
        return None


def _at(item, path):
    for key in path[2:].split("."):
        if not isinstance(item, dict) or key not in item:
            return _ABSENT
        item = item[key]
    return item


def _plain(value):
    """Equal JSON has equal plain values, however its numbers are written."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return float(value) if isinstance(value, _Number) else value


def _value(kind: str, v):
    if not isinstance(v, str):
        return None
    if kind == "int":
        whole = re.fullmatch(r"[+-]?\d+", v.strip()) and int(v)
        return str(whole) if isinstance(whole, int) and -(2**31) <= whole < 2**31 else None
    if kind == "datetime2":
        if not re.fullmatch(r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?", v):
            return None
        try:
            return dt.datetime.fromisoformat(v).strftime("%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    width = kind[len("nvarchar(") : -1]
    return str(v) if width == "max" else v[: int(width)]


def expected(folder):
    out = []
    columns = sequential.read(folder, "json_columns")
    for (source, _), view in columns.groupby(["source", "view_name"]):
        docs = sequential.read(folder, source)
        for doc_id, doc in zip(docs[json_views.SOURCES[source]], docs.doc):
            parsed = _parse(doc)
            items = parsed if isinstance(parsed, list) else [parsed]
            objects = [(i, o) for i, o in enumerate(items) if isinstance(o, dict)]
            paths = [p if isinstance(p, str) else f"$.{n}" for p, n in zip(view.path, view.name)]
            if any(s and _at(o, p) is _ABSENT for s, p in zip(view.strict, paths) for _, o in objects):
                continue
            for position, item in objects:
                for column_id, kind, path, as_json in zip(view.column_id, view.type, paths, view.as_json):
                    held = _at(item, path)
                    fragment = _plain(held) if as_json and isinstance(held, (dict, list)) else None
                    out.append((column_id, doc_id, position, None if as_json else _value(kind, held), fragment))
    return sorted(out, key=lambda r: r[:3])


def test_values_equal_plain_reading(spark, any_dir):
    got = json_views.shred_declared_columns(spark, any_dir).collect()
    rows = [(*r[:4], _plain(_parse(r.json)) if r.json is not None else None) for r in got]
    assert sorted(rows, key=lambda r: r[:3]) == expected(any_dir)
    # Each view is a table of its own, with the declared columns.
    columns = sequential.read(any_dir, "json_columns")
    for name, view in columns.groupby("view_name"):
        table = spark.table(f"json_views.{name}")
        assert table.columns == list(view.sort_values("column_id").name)
        assert table.count() == sum(r.column_id == view.column_id.min() for r in got)


def test_odd_documents(spark, tmp_path):
    # Documents made up for this test.
    docs = ['{"a":{"b":1.50},"n":"7"}', '[{"a":null},3,{"a":[1]}]', '[{"n":1}]', "[]", "5", "{", '{"a":"\U0001f600xyz","n":3000000000}']
    pd.DataFrame({"doc_id": range(len(docs)), "doc": docs}).to_parquet(tmp_path / "person_docs.parquet")
    declared = [("t", "nvarchar(3)", "$.a", True, False), ("f", "nvarchar(max)", "$.a", False, True), ("deep", "nvarchar(3)", "$.a.b", False, False), ("n", "int", None, False, False)]
    table = pd.DataFrame(declared, columns=["name", "type", "path", "strict", "as_json"])
    table.assign(column_id=range(4), view_name="V w", source="person_docs").to_parquet(tmp_path / "json_columns.parquet")
    got = json_views.shred_declared_columns(spark, str(tmp_path)).orderBy("doc_id", "position", "column_id").collect()
    by_object = {}
    for r in got:
        by_object.setdefault((r.doc_id, r.position), []).append(r.json if r.column_id == 1 else r.value)
    assert by_object == {
        (0, 0): [None, '{"b":1.5}', "1.5", "7"],
        (1, 0): [None] * 4,
        (1, 2): [None, "[1]", None, None],
        (6, 0): ["\U0001f600xy", None, None, None],
    }


def test_unknown_types_are_refused():
    with pytest.raises(ValueError, match="unknown type"):
        JsonColumn("a", "money")
