"""Mirrors, feed-health reports and sketches against exact or brute-force answers."""

import collections

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from changeloom.plans import messages, picks
from tests.builders import LogBuilder, envelope, tables_folder
from tests.conftest import rows_of

COLUMNS = [
    ("out_order", "id", "bigint", 1, True),
    ("out_order", "out_order_code", "string", 2, False),
    ("out_order", "status", "string", 3, False),
    ("out_order", "update_time", "timestamp", 4, False),
]
REGISTRY = (COLUMNS, "table_name string, column_name string, data_type string, ordinal int, is_key boolean")


def mirror_log():
    b = LogBuilder()
    b.add(envelope(type_="INSERT", es=1000, data=[{"id": "1", "out_order_code": "A", "status": "NEW", "update_time": "2026-03-02 10:00:00"}]))
    b.add(envelope(type_="UPDATE", es=3000, data=[{"id": " 1 ", "out_order_code": "A", "status": "DONE"}]))
    b.add(envelope(type_="INSERT", es=1000, data=[{"id": "2", "out_order_code": "B", "status": "NEW"}]))
    b.add(envelope(type_="DELETE", es=5000, data=[{"id": "2"}]))
    b.add(envelope(type_="INSERT", es=2000, data=[{"id": "2", "out_order_code": "B", "status": "LATE"}]))
    b.add(envelope(type_="UPDATE", es=4000, data=[{"id": "x", "status": "BAD"}, {"id": "3", "status": "S"}]))
    b.add(envelope(type_="UPDATE", es=None, data=[{"id": "1", "status": "NOES"}]))
    b.replay_last()
    return b


def _python_log(tables_dir):
    return pq.read_table(f"{tables_dir}/binlog_messages.parquet").to_pylist()


def test_routing_and_text(spark):
    # Made-up message bodies with odd routing fields.
    b = LogBuilder()
    b.add(b'{"table":"x","type":"INSERT"}', key="k")
    b.add(b'{"table":"","type":null}')
    b.add(b'{"type":"UPDATE"}')
    b.add(b'{"table":"t","database":"source2_db"}', topic="cdc.tms.main")
    b.add(b'{"table":"t","database":null}', topic="cdc.wms.east")
    folder = tables_folder(spark, b.rows)
    routed = sorted((r.topic, r.tag, bytes(r.key)) for r in messages.route_by_field(spark, folder).collect())
    assert routed == [("", "", b""), ("ods.unrouted", "UPDATE", b""), ("t", "", b""), ("t", "", b""), ("x", "INSERT", b"k")]
    labels = sorted(r.label for r in messages.union_streams(spark, folder).collect())
    assert labels == ["unionSource:null", "unionSource:unionSource_db"]
    fixed = messages.route_fixed(spark, folder).select("topic", "tag").distinct().collect()
    assert [tuple(r) for r in fixed] == [("ods.changes", "")]


def test_connect_lines(spark):
    b = LogBuilder()
    b.add(b'{"table":"t","type":"INSERT"}', topic="cdc.wms.east")
    b.add(b'{"table":"t","es":null}', topic="cdc.wms.west")
    folder = tables_folder(spark, b.rows)
    lines = sorted(r.line for r in messages.connect_streams(spark, folder).collect())
    assert lines == [
        "------processElement1:table:t；type:INSERT。----------------",
        "------processElement2:table:t；es:null。----------------",
    ]


def test_pick_lines_and_hours(spark, sf001):
    lines = picks.format_report_lines(spark, sf001).collect()
    assert all(r.line.startswith("time:") and ",amount:" in r.line for r in lines)
    total = picks.pick_amount_by_hour(spark, sf001).agg(F.sum("pick_orders")).first()[0]
    raw = spark.read.parquet(f"{sf001}/pick_orders.parquet").distinct().where(F.col("generate_time").isNotNull()).count()
    assert total == raw
