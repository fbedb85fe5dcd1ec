"""Person and manifest documents against plain-Python readings of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

from lakeshore.plans import manifests, persons
from tests import sequential
from tests.helpers import normalise, rows_of


def _parse(doc: str):
    try:
        return json.loads(doc.lstrip("\ufeff").strip())
    except ValueError:
        return None


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v.strip()):
        return int(v)
    return None


def _dob(v):
    if not isinstance(v, str):
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2})?", v):
                return dt.datetime.strptime(v, fmt)
        except ValueError:
            pass
    return None


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return json.dumps(v)
    return None


def expected_person_rows(folder):
    docs = sequential.read(folder, "person_docs")
    out = []
    for doc_id, doc in zip(docs.doc_id, docs.doc):
        v = _parse(doc)
        people = v if isinstance(v, list) else [v] if isinstance(v, dict) else None
        if people is None or any(not isinstance(p, dict) or "id" not in p for p in people):
            continue
        for p in people:
            info = p.get("info") if isinstance(p.get("info"), dict) else {}
            name = lambda k: info.get(k)[:50] if isinstance(info.get(k), str) else None
            base = (doc_id, _int(p["id"]), name("name"), name("surname"), _int(p.get("age")), _dob(p.get("dob")))
            skills = info.get("skills")
            if isinstance(skills, list) and skills:
                for s in skills:
                    t = _text(s)
                    out.append((*base, t[:8] if t is not None else None))
            else:
                out.append((*base, None))
    return out


def test_shred_person_docs(spark, any_dir):
    got = rows_of(persons.shred_person_docs(spark, any_dir))
    assert got == normalise(expected_person_rows(any_dir))


def test_strict_ids_and_malformed(spark, any_dir):
    docs = sequential.read(any_dir, "person_docs")
    expected = []
    for doc_id, doc in zip(docs.doc_id, docs.doc):
        v = _parse(doc)
        if not isinstance(v, (list, dict)):
            expected.append((doc_id, "malformed"))
        elif any(not isinstance(p, dict) or "id" not in p for p in (v if isinstance(v, list) else [v])):
            expected.append((doc_id, "missing_id"))
    assert rows_of(persons.check_strict_person_ids(spark, any_dir)) == normalise(expected)


def test_publish_manifests_sequentially(spark, any_dir):
    schemas = sequential.read(any_dir, "catalog_schemas")
    tabs = sequential.read(any_dir, "catalog_tables")
    by_id = dict(zip(schemas.schema_id, schemas.name.str.lower()))
    known_s = set(by_id.values())
    known_t = {(by_id[s], n.lower()) for s, n in zip(tabs.schema_id, tabs.name) if s in by_id}
    m = sequential.read(any_dir, "manifests").sort_values(["written_at", "manifest_id"])
    expected = []
    for mid, doc in zip(m.manifest_id, m.doc):
        v = _parse(doc)
        items = v if isinstance(v, list) else [v] if isinstance(v, dict) else []
        for pos, o in enumerate(items):
            if not isinstance(o, dict):
                continue
            s, t, loc = (_text(o.get(k)) for k in ("schema_name", "table_name", "location"))
            if s is None or t is None or loc is None:
                continue
            created_schema = s.lower() not in known_s
            known_s.add(s.lower())
            if (s.lower(), t.lower()) in known_t:
                continue
            known_t.add((s.lower(), t.lower()))
            expected.append((mid, pos, s, t, loc, created_schema))
    assert rows_of(manifests.publish_manifests(spark, any_dir)) == normalise(expected)
