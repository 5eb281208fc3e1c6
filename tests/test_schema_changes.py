"""Rows by schema version and message shapes, compared with plain Python."""

import re
import tempfile
from collections import defaultdict
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from changeloom.plans import schema_changes
from changeloom.plans.schema_changes import message_shape_changes, rows_by_schema_version, shape_of
from tests import plain
from tests.builders import LogBuilder, envelope, tables_folder


def fits(value, kind):
    if value is None or kind == "string":
        return True
    if kind == "timestamp":
        try:
            return bool(datetime.strptime(value.strip(), "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return False
    limit = 2**31 if kind == "int" else 2**63
    return bool(re.fullmatch(r"\s*[+-]?[0-9]+\s*", value)) and -limit <= int(value) < limit


def versions_by_definition(tables_dir):
    declared, added, result = defaultdict(dict), defaultdict(dict), {}
    for r in plain.rows(tables_dir, "table_columns"):
        declared[r["table_name"]][r["column_name"]] = r["data_type"]
    messages = [m | {"time": m["born"] if m["es"] is None else m["es"] * 1000} for m in plain.messages(tables_dir) if m["body"].get("table") in declared]
    for m in sorted(messages, key=lambda m: m["time"]):
        name = re.match(r"ALTER TABLE \S+ ADD COLUMN `(\w+)`", m["body"].get("sql") or "", re.I)
        if m["body"].get("isDdl") is True and name and name[1] not in declared[m["body"]["table"]]:
            added[m["body"].get("database"), m["body"]["table"]].setdefault(name[1], m["time"])
    for m in messages:
        if m["body"].get("isDdl") is not False:
            continue
        table = m["body"]["table"]
        valid = {n: t for n, t in added[m["body"].get("database"), table].items() if t <= m["time"]}
        for pos, row in enumerate(m["body"].get("data") or []):
            unknown = sorted(f for f in row if f not in declared[table] and f not in valid)
            wrong = sorted(f for f, v in row.items() if f in declared[table] and not fits(v, declared[table][f]))
            result[*m["at"], pos] = (table, max(valid.values(), default=None), len(declared[table]) + len(valid), unknown, wrong)
    return result


def test_rows_get_the_columns_of_their_time(spark, odd):
    out = tempfile.mkdtemp(prefix="typed-")
    found = rows_by_schema_version(spark, odd, f"{out}/tables").withColumn("schema_from", F.unix_micros("schema_from"))
    rows = {tuple(r[:4]): tuple(r[4:]) for r in found.collect()}
    assert rows == versions_by_definition(odd) and found.count() == len(rows)
    typed = spark.read.parquet(f"{out}/tables/out_order")
    assert typed.count() == sum(v[0] == "out_order" for v in rows.values())
    assert dict(typed.select("row.*").dtypes)["update_time"] == "timestamp"


def test_message_shapes_between_days(spark, odd):
    days, expected = defaultdict(lambda: defaultdict(list)), {}
    for m in plain.messages(odd):
        if isinstance(m["body"].get("table"), str):
            day = date.fromordinal(date(1970, 1, 1).toordinal() + m["born"] // 86_400_000_000)
            days[m["body"]["table"]][day] += [(field, (m["born"], *m["at"])) for field in shape_of(m["body"])]
    for table, by_day in days.items():
        previous = None
        for day in sorted(by_day):
            places = defaultdict(list)
            for field, at in by_day[day]:
                places[field].append(at)
            for field in places.keys() | (previous or set()):
                change = "lost" if field not in places else "new" if previous is not None and field not in previous else None
                expected[table, day, *field] = (len(places[field]), change, *(min(places[field])[1:] if places[field] else (None,) * 3))
            previous = {f for f, at in places.items() if at}
    found = message_shape_changes(spark, odd).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == expected and len(found) == len(expected)


def test_shape_of_nested_values():
    body = {"a": [1, "x", [None, {"b": True}]], "c": None, "d": {}}
    assert shape_of(body) == {("a", "array"), ("a[]", "number"), ("a[]", "string"), ("a[]", "array"), ("a[][]", "object"), ("a[][].b", "boolean"), ("d", "object")}


def test_shape_of_odd_names():
    assert shape_of({"": {"a": 1.5}, "b": {"": [[]]}}) == {("a", "number"), ("b", "object"), ("b.", "array"), ("b.[]", "array")}
    assert shape_of({}) == shape_of(None) == set() and shape_of([1], "c") == {("c", "array"), ("c[]", "number")}


def test_equal_shapes_are_built_once(monkeypatch):
    bodies = pa.array(['{"n": 1, "s": "x"}', '{"n": null}', '{"s": "y", "n": ' + "9" * 5000 + "}"])
    built, array = [], pa.array
    monkeypatch.setattr(pa, "array", lambda values, kind: built.append(len(values)) or array(values, kind))
    both = [{"path": "n", "kind": "number"}, {"path": "s", "kind": "string"}]
    assert schema_changes._shapes(bodies).to_pylist() == [both, [], both]
    assert built == [2, 3]


def test_many_added_columns_do_not_widen_the_rows(spark):
    log = LogBuilder()
    for n in range(40):
        log.add(envelope(es=n * 1_000_000, is_ddl=True, type_="ALTER", sql=f"ALTER TABLE `out_order` ADD COLUMN `ext_{n}` text"))
        log.add(envelope(es=n * 1_000_000 + 1, data=[{"id": str(n), f"ext_{n}": "a", "ext_39": "b"}]))
    columns = ([("out_order", "id", "bigint", 1, True)], "table_name string, column_name string, data_type string, ordinal int, is_key boolean")
    out = tempfile.mkdtemp(prefix="typed-")
    found = rows_by_schema_version(spark, tables_folder(spark, log.rows, table_columns=columns), f"{out}/tables").withColumn("schema_from", F.unix_millis("schema_from")).collect()
    assert sorted(tuple(r[5:]) for r in found) == sorted((n * 1_000_000, n + 2, ["ext_39"] if n < 39 else [], []) for n in range(40))
    typed = spark.read.parquet(f"{out}/tables/out_order")
    assert typed.select("row.*").columns == ["id"]
    assert {r[0]: r[1] for r in typed.select("row.id", "added").collect()} == {n: {f"ext_{n}": "a"} | ({"ext_39": "b"} if n == 39 else {}) for n in range(40)}


def test_shapes_are_compared_without_the_bodies(spark, monkeypatch):
    log = LogBuilder().add(envelope(data=[{"id": "1"}])).replay_last().add(envelope(data=[{"id": "2"}]))
    plans, write = [], schema_changes.materialize
    monkeypatch.setattr(schema_changes, "materialize", lambda df, purpose: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, purpose))
    found = {(r["path"], r["kind"]): r["messages"] for r in message_shape_changes(spark, tables_folder(spark, log.rows)).collect()}
    assert found["data[].id", "string"] == 2
    assert plans and not any("first(value" in plan for plan in plans)
