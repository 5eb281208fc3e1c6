from pyspark.sql import functions as F

from changeloom.operators.envelope import accepted, parse_envelopes, quarantine_bad_messages
from changeloom.plans import messages
from changeloom.sources.log import read_log
from tests.builders import LogBuilder, envelope, tables_folder

# Bodies below are made up for the tests, including the deliberately broken ones.
BODIES = {
    "ok": envelope(data=[{"id": "1"}]),
    "quoted_es": b'{"es":"12","table":"out_order","data":[]}',
    "ddl_null": envelope(is_ddl=None, data=[]),
    "mysql_array": b'{"es":1,"table":"x","mysqlType":["a"]}',
    "null": None,
    "empty": b"",
    "bad_utf8": b'\xff\xfe{"es":1}',
    "truncated": b'{"data":[{"id":"1"}',
    "bare_string": b'"out_order_details"',
    "data_strings": b'{"es":5,"data":["x"]}',
}


def _log(spark):
    b = LogBuilder()
    for name, value in BODIES.items():
        b.add(value, tag=name)
    return b


def test_strict_and_object_acceptance(spark):
    folder = tables_folder(spark, _log(spark).rows)
    log = read_log(spark, f"{folder}/binlog_messages.parquet")
    strict = {r.tag: r.fault for r in parse_envelopes(log, ["es"], keep=["tag"]).collect()}
    loose = {r.tag: (r.fault, r.es) for r in parse_envelopes(log, ["es"], strict=False, keep=["tag"]).collect()}
    assert strict["ok"] is None and strict["ddl_null"] is None and strict["mysql_array"] is None
    for bad in ["quoted_es", "null", "empty", "bad_utf8", "truncated", "bare_string", "data_strings"]:
        assert strict[bad], bad
    assert loose["quoted_es"] == (None, None)
    assert loose["data_strings"] == (None, 5)
    for bad in ["null", "empty", "bad_utf8", "truncated", "bare_string"]:
        assert loose[bad][0], bad


def test_accepted_plus_rejected_is_input(spark, odd):
    log = read_log(spark, f"{odd}/binlog_messages.parquet")
    good = messages.parse_changelog(spark, odd).count()
    bad = messages.quarantine_bad_messages(spark, odd).count()
    assert good + bad == log.count()


def test_parse_changelog_keeps_mysql_type_text_and_digits(spark):
    folder = tables_folder(spark, _log(spark).rows)
    rows = {r.offset: r for r in messages.parse_changelog(spark, folder).collect()}
    assert rows[3].mysqlType == '["a"]'
    assert rows[0].data == [{"id": "1"}]


def test_single_json_parse_and_no_python_udf(spark, sf001):
    df = messages.filter_table(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in physical and "BatchEvalPython" not in physical
    assert "CartesianProduct" not in physical and "BroadcastNestedLoopJoin" not in physical


def test_decode_replaces_invalid_bytes_and_encode_round_trips(spark, odd):
    decoded = messages.decode_messages(spark, odd)
    assert decoded.count() == read_log(spark, f"{odd}/binlog_messages.parquet").count()
    enc = messages.encode_messages(spark, odd)
    back = enc.select(F.col("value").cast("string").alias("t")).where(F.col("t").isNotNull())
    assert back.where(F.col("t").contains("�")).count() == 0


def test_quarantine_reasons_are_named(spark, odd):
    reasons = quarantine_bad_messages(read_log(spark, f"{odd}/binlog_messages.parquet"))
    assert reasons.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0


def test_filters_follow_exact_names(spark):
    b = LogBuilder()
    b.add(envelope(table="out_order", data=[]))
    b.add(envelope(table="OUT_ORDER", data=[]))
    b.add(envelope(table="out_order", type_="insert", data=[]))
    b.add(envelope(table="out_order", is_ddl=True, data=None))
    b.add(envelope(table="out_order", is_ddl=None, data=None))
    folder = tables_folder(spark, b.rows)
    assert sorted(r.offset for r in messages.filter_table(spark, folder).collect()) == [0, 2, 3, 4]
    assert sorted(r.offset for r in messages.filter_change_type(spark, folder).collect()) == [0, 1, 3, 4]
    assert sorted(r.offset for r in messages.drop_ddl(spark, folder).collect()) == [0, 1, 2]
    assert sorted(r.offset for r in messages.filter_has_rows(spark, folder).collect()) == [0, 1, 2]
    routes = sorted((r.offset, r.route) for r in messages.split_by_table(spark, folder).collect())
    assert (0, "orders") in routes and (3, "orders") in routes and (1, "orders") not in routes


def test_malformed_bodies_and_exact_numbers(spark):
    bodies = [
        b'{"table":"t"} xyz', b'{"es":1}{"es":2}', b'{"es": 1.0, "id": 2e1, "data": [{"a": 1.10000000000000000001, "b": -12345678901234567890123, "c": "x, 1.5\\" : 2.50"}]}',
        b'{"es": 3, "sqlType": [], "mysqlType": {"id": "bigint(20)",  "n": "enum(\'}\')"}}', b'{"es": [1]}', b'{"es": null, "ts": 12}  ',
    ]
    b = LogBuilder()
    for value in bodies:
        b.add(value)
    folder = tables_folder(spark, b.rows)
    log = read_log(spark, f"{folder}/binlog_messages.parquet")
    assert {r.offset for r in parse_envelopes(log, ["table"], strict=False).where("fault is not null").collect()} == {0, 1}
    assert {r.offset: r.reason for r in messages.quarantine_bad_messages(spark, folder).collect()} == {
        0: "malformed JSON", 1: "malformed JSON", 4: "wrong JSON type for field(s): es",
    }
    rows = {r.offset: r for r in messages.parse_changelog(spark, folder).collect()}
    assert (rows[2].es, rows[2].id, rows[2].data) == (1, 20, [{"a": "1.10000000000000000001", "b": "-12345678901234567890123", "c": 'x, 1.5" : 2.50'}])
    assert rows[3].mysqlType == '{"id": "bigint(20)",  "n": "enum(\'}\')"}' and rows[3].sqlType is None
    assert (rows[5].es, rows[5].ts) == (None, 12)
