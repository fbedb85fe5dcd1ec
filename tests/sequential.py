"""A plain, one-file-at-a-time loader used as the brute-force expectation.

It reads the input tables with pandas and applies every staged version to its
table in order with Python's csv module, exactly as the load rules describe.
Only meant for the small test folders.
"""

from __future__ import annotations

import csv
import os
import re
from collections import Counter, defaultdict

import pandas as pd

DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
NEEDED = ["time", "tavg", "tmin", "tmax", "prcp"]


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def route(prefix: str, file_name: str):
    segs = prefix.split("/")
    parts = file_name.split(".")
    table = "_".join(parts[:-1])
    return segs[0], segs[-1], table


def split(line: str) -> list[str]:
    return next(csv.reader([line]))


def number(field):
    if field is None:
        return None
    s = field.strip()
    return float(s) if DECIMAL.match(s) else None


def parse_file(lines: list[str]):
    """(header_ok, rows) where rows are (line_no, time, values)."""
    header = [n.strip().lower() for n in split(lines[0].lstrip("\ufeff").removesuffix("\r"))]
    if any(c not in header for c in NEEDED):
        return False, []
    pos = {c: header.index(c) for c in NEEDED}
    rows = []
    for i, line in enumerate(lines[1:], start=1):
        if line.strip() == "":
            continue
        f = split(line.removesuffix("\r"))
        get = lambda c: f[pos[c]] if pos[c] < len(f) else None
        t = (get("time") or "").strip()
        if t == "":
            continue
        rows.append((i, t, tuple(number(get(c)) for c in NEEDED[1:])))
    return True, rows


def versions(folder: str):
    files = read(folder, "staged_files").drop_duplicates("file_id")
    lines = read(folder, "file_lines")
    by_file = defaultdict(dict)
    for fid, no, line in zip(lines.file_id, lines.line_no, lines.line):
        by_file[fid][no] = line
    out = []
    for r in files.itertuples():
        content = by_file.get(r.file_id)
        ordered = [content[k] for k in sorted(content)] if content else None
        out.append((r, ordered))
    return out


FIRST: dict = {}
STAGED: dict = {}
CLASSIFIED: dict = {}


def load_all(folder: str, key=lambda r: (r.staged_at, r.file_id), only=None):
    """Apply every version in ``key`` order. Returns (tables, outcome) where
    tables maps (dataset, table) to a list of [time, values, file_id]."""
    tables: dict = {}
    outcome = {}
    FIRST.clear()
    STAGED.clear()
    CLASSIFIED.clear()
    for r, lines in sorted(versions(folder), key=lambda x: key(x[0])):
        if only is not None and not only(r):
            continue
        container, dataset, table = route(r.prefix, r.file_name)
        if dataset == "" or table == "":
            outcome[r.file_id] = "unroutable"
            continue
        if not lines:
            outcome[r.file_id] = "no_lines"
            continue
        ok, rows = parse_file(lines)
        if not ok:
            outcome[r.file_id] = "missing_columns"
            continue
        k = (dataset.lower(), table.lower())
        current = tables.get(k)
        existing = Counter(t for t, _, _ in current) if current is not None else Counter()
        counts = Counter(t for _, t, _ in rows)
        if any(c > 1 and t in existing for t, c in counts.items()):
            outcome[r.file_id] = "repeated_time"
            continue
        if current is None:
            current = tables[k] = []
            FIRST[k] = (r.file_id, container, rows)
        outcome[r.file_id] = "applied"
        STAGED[r.file_id] = r.staged_at
        CLASSIFIED[r.file_id] = (k, sum(1 for t in counts if t in existing), sum(1 for t in counts if t not in existing))
        by_time = {t: v for _, t, v in rows}
        for row in current:
            if row[0] in by_time:
                row[1] = by_time[row[0]]
                row[2] = r.file_id
        for _, t, v in rows:
            if t not in existing:
                current.append([t, v, r.file_id])
    return tables, outcome


def effects(folder: str, only=None) -> dict:
    """(rows inserted, rows updated) by every file that applies."""
    held, found = defaultdict(Counter), {}
    _, outcome = load_all(folder, only=only)
    applied = [x for x in versions(folder) if outcome.get(x[0].file_id) == "applied"]
    for r, lines in sorted(applied, key=lambda x: (x[0].staged_at, x[0].file_id)):
        _, dataset, table = route(r.prefix, r.file_name)
        rows = held[dataset.lower(), table.lower()]
        counts = Counter(t for _, t, _ in parse_file(lines)[1])
        new = Counter({t: n for t, n in counts.items() if t not in rows})
        found[r.file_id] = (new.total(), sum(rows[t] for t in counts if t in rows))
        rows.update(new)
    return found


def lake_rows(tables) -> list[tuple]:
    return sorted(
        ((d, t, time, *vals) for (d, t), rows in tables.items() for time, vals, _ in rows),
        key=repr,
    )
