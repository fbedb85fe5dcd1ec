"""The replayed catalog against applying every event one at a time."""

from __future__ import annotations

from lakeshore.plans import catalog_log
from lakeshore.plans.manifests import manifest_objects
from lakeshore.sources import tables
from tests import sequential
from tests.helpers import normalise, rows_of


def replay(schemas, registered, requests, objects):
    """(histories, names of the schemas left) after every event, one by one."""
    held = {name.lower(): {} for _, name in schemas}
    names, drops = dict(schemas), {}
    for _, schema_id, name, location in sorted(registered):
        if schema_id in names:
            held[names[schema_id].lower()].setdefault(name.lower(), (location, None))
            drops[names[schema_id].lower(), name.lower()] = 0
    events = [(at, 0, i, 0, action, name) for i, at, action, name in requests]
    events += [(at, 1, i, position, *rest) for i, at, position, *rest in objects if None not in rest]
    for _, kind, i, _, *event in sorted(events, key=lambda e: e[:4]):
        if kind == 0:
            action, schema = event[0], event[1].strip().lower()
            if action != "create_schema":
                for table in held.pop(schema, {}):
                    drops[schema, table] += 1
            if action != "drop_schema_cascade":
                held.setdefault(schema, {})
        else:
            schema, table, location = event[0].lower(), event[1].lower(), event[2]
            held.setdefault(schema, {}).setdefault(table, (location, i))
            drops.setdefault((schema, table), 0)
    rows = [(s, t, n, t in held.get(s, {}), *held.get(s, {}).get(t, (None, None))) for (s, t), n in drops.items()]
    return rows, set(held)


def test_equals_replay_one_by_one(spark, any_dir):
    pick = lambda name, *columns: list(sequential.read(any_dir, name)[list(columns)].itertuples(index=False, name=None))
    objects = manifest_objects(tables.load(spark, any_dir, "manifests"))
    objects = [(r.manifest_id, r.written_at, r.position, r.schema_name, r.table_name, r.location) for r in objects.collect()]
    rows, left = replay(
        pick("catalog_schemas", "schema_id", "name"), pick("catalog_tables", "table_id", "schema_id", "name", "location"),
        pick("schema_requests", "request_id", "requested_at", "action", "schema_name"), objects,
    )
    before = {r[0] for r in spark.sql("SHOW NAMESPACES").collect()}
    assert rows_of(catalog_log.replay_catalog_log(spark, any_dir)) == normalise(rows)
    made = {r[0] for r in spark.sql("SHOW NAMESPACES").collect()} - before
    assert len([name for name in made if name.startswith("replayed_")]) == len(left)
    assert sum(spark.sql(f"SHOW TABLES IN `{name}`").count() for name in made if name.startswith("replayed_")) == sum(r[3] for r in rows)


def test_ties_and_returns(spark):
    at = lambda day: f"timestamp_ntz '2025-01-{day:02d}'"
    schemas = spark.sql("select 1 schema_id, 'Sea' name")
    registered = spark.sql("select 7 table_id, 1 schema_id, 'Buoy' name, '/a' location union all select 5, 1, 'BUOY', '/b' union all select 9, 4, 'lost', '/c'")
    requests = spark.sql(f"select 1L request_id, {at(3)} requested_at, 'recreate_schema' action, ' SEA ' schema_name union all select 2L, {at(5)}, 'drop_schema_cascade', 'sea' union all select 3L, {at(1)}, 'drop_schema_cascade', 'air'")
    objects = spark.sql(f"""select * from values (4L, {at(3)}, 0, 'sea', 'buoy', '/d'), (3L, {at(4)}, 0, 'sea', 'buoy', '/e'),
        (5L, {at(6)}, 1, 'air', 'Kite', '/f'), (5L, {at(6)}, 0, 'Air', 'kite', '/g'), (6L, {at(7)}, 0, 'air', 'none', null)
        as t(manifest_id, written_at, position, schema_name, table_name, location)""")
    events = catalog_log.catalog_events(schemas, registered, requests, objects)
    assert rows_of(catalog_log.table_histories(events)) == normalise([("air", "kite", 0, True, "/g", 5), ("sea", "buoy", 2, False, None, None)])
    assert rows_of(catalog_log.surviving_schemas(events)) == [("air",)]
