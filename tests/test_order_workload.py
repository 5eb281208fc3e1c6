"""Backlog, picking load, wide order table and measured disorder, compared with plain Python."""

import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from changeloom.operators.interval_sums import interval_totals, levels_for, trailing_sums
from changeloom.plans.disorder import DisorderRecord, lags, watermark_delay
from changeloom.plans.order_workload import order_backlog, order_wide_table, pick_load_at_order
from changeloom.sources.log import read_log
from tests import plain

HOUR = 3_600_000


def first_times(tables_dir, table, type_):
    """Earliest es per topic and order code."""
    found = {}
    for m in plain.messages(tables_dir):
        if m["es"] is not None and m["body"].get("table") == table and m["body"].get("type") == type_:
            for row in m["body"].get("data") or []:
                if row.get("out_order_code") is not None:
                    key = m["at"][0], row["out_order_code"]
                    found[key] = min(m["es"], found.get(key, m["es"]))
    return found


def test_backlog(spark, odd):
    warehouses = {r["topic"]: r["warehouse_id"] for r in plain.rows(odd, "warehouses")}
    shipped, deleted, moves = {}, first_times(odd, "out_order", "DELETE"), defaultdict(Counter)
    for (_, code), es in first_times(odd, "waybill", "INSERT").items():
        shipped[code] = min(es, shipped.get(code, es))
    for (topic, code), opened in first_times(odd, "out_order", "INSERT").items():
        if topic in warehouses:
            ends = [t for t in (shipped.get(code), deleted.get((topic, code))) if t is not None]
            moves[warehouses[topic]][opened // HOUR, 1] += 1
            if ends:
                moves[warehouses[topic]][max(opened, min(ends)) // HOUR, -1] += 1
    expected = []
    for warehouse, counts in moves.items():
        still = 0
        for hour in sorted({h for h, _ in counts}):
            still += counts[hour, 1] - counts[hour, -1]
            expected.append((warehouse, hour * HOUR * 1000, counts[hour, 1], counts[hour, -1], still))
    assert sorted(map(tuple, order_backlog(spark, odd).withColumn("hour_start", F.unix_micros("hour_start")).collect())) == sorted(expected)


def test_picking_load_for_any_spans(spark, odd):
    warehouses = {r["topic"]: r["warehouse_id"] for r in plain.rows(odd, "warehouses")}
    entered = {(warehouses[t], c): es for (t, c), es in first_times(odd, "out_order", "INSERT").items() if t in warehouses}
    picks = {r["id"]: r for r in plain.rows(odd, "pick_orders") if r["generate_time"] is not None and r["plan_amount"] is not None}.values()
    spans = {"minute": 60, "odd": 12_345, "month": 30 * 86_400}
    load = lambda w, es, s: sum(p["plan_amount"] for p in picks if p["warehouse_id"] == w and es - 1000 * s <= p["generate_time"] < es)
    expected = {(w, c, es, *(load(w, es, s) for s in spans.values())) for (w, c), es in entered.items()}
    found = pick_load_at_order(spark, odd, spans).withColumn("entered_at", F.unix_millis("entered_at")).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    with pytest.raises(ValueError):
        pick_load_at_order(spark, odd, {"second": 1})


def test_range_sums_at_interval_edges(spark):
    amounts = [(t, t + 1) for t in range(-20, 40)] + [(None, 5), (3, None)]
    totals = interval_totals(spark.createDataFrame(amounts, "t long, n long").withColumn("k", F.lit(1)), ["k"], "t", "n", levels_for(33))
    spans = {f"s{n}": n for n in (1, 2, 7, 16, 33)}
    points = spark.createDataFrame([(1, now) for now in range(-25, 60)], "k int, now long")
    for r in trailing_sums(points, totals, ["k"], "now", spans, levels_for(33)).collect():
        assert all(r[name] == sum(t + 1 for t in range(-20, 40) if r["now"] - n <= t < r["now"]) for name, n in spans.items())


def number(text):
    text = (text or "").strip(" ")
    return int(text) if text.lstrip("+-").isdecimal() and len(text) < 19 else None


def test_wide_table(spark, odd):
    last = {}
    for m in plain.messages(odd):
        b, es = m["body"], m["es"]
        if b.get("isDdl") is False and es is not None and b.get("type") in ("INSERT", "UPDATE", "DELETE"):
            for pos, row in enumerate(b.get("data") or []):
                key, order = (b.get("table"), number(row.get("id"))), (es, m["born"], *m["at"], pos)
                if key[1] is not None and (key not in last or last[key][0] < order):
                    last[key] = order, b["type"], row
    rows = defaultdict(list)
    for (table, id_), (_, type_, row) in last.items():
        if type_ != "DELETE":
            rows[table].append((id_, row))
    expected = set()
    for id_, order in rows["out_order"]:
        parts = []
        for table, field in (("out_order_details", "amount"), ("dwd_wms_pick_order", "plan_amount"), ("waybill", "weight_g")):
            own = [r for _, r in rows[table] if r.get("out_order_code") is not None and r.get("out_order_code") == order.get("out_order_code")]
            parts += [len(own), sum(number(r.get(field)) or 0 for r in own)]
        expected.add((id_, order.get("out_order_code"), order.get("status"), *parts))
    found = order_wide_table(spark, odd).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def lags_by_definition(tables_dir):
    newest, found = {}, defaultdict(list)
    for m in sorted((m for m in plain.messages(tables_dir) if m["es"] is not None), key=lambda m: (m["born"], *m["at"][1:])):
        topic = m["at"][0]
        newest[topic] = max(m["es"], newest.get(topic, m["es"]))
        found[topic].append(newest[topic] - m["es"])
    return found


def test_delay_covers_the_share_asked_for(spark, odd):
    expected = lags_by_definition(odd)
    for share in (0.5, 0.99):
        rows = watermark_delay(spark, odd, share).collect()
        assert {r["topic"]: r["messages"] for r in rows} == {t: len(v) for t, v in expected.items()}
        for r in rows:
            own = expected[r["topic"]]
            assert sum(lag <= r["delay_ms"] for lag in own) >= (share - 0.005) * len(own) and sum(lag < r["delay_ms"] for lag in own) <= (share + 0.005) * len(own)
            assert r["late"] == sum(lag > r["delay_ms"] for lag in own)


def test_disorder_is_measured_part_by_part(spark, odd):
    log = read_log(spark, f"{odd}/binlog_messages.parquet")
    record = DisorderRecord(spark, tempfile.mkdtemp(prefix="disorder-"))
    middle = log.agg(F.expr("percentile_approx(unix_micros(born_ts), 0.5)")).first()[0]
    assert record.add(log.where(F.unix_micros("born_ts") < middle), "1") and record.add(log.where(F.unix_micros("born_ts") >= middle), "2") and not record.add(log, "2")
    expected = lags_by_definition(odd)
    assert {r["topic"]: r["messages"] for r in record.delays(0.9).collect()} == {t: len(v) for t, v in expected.items()}
    everything = record.delays(0.9).withColumn("delay_ms", F.lit(0))
    assert sorted(r["lag_ms"] for r in record.late(everything).collect()) == sorted(lag for v in expected.values() for lag in v if lag > 0)
    assert sorted(r["lag_ms"] for r in lags(log).collect()) == sorted(lag for v in expected.values() for lag in v)


def test_range_sums_are_not_broadcast(spark):
    # A few kilobytes by their estimate, but many rows once cut into ranges.
    amounts = spark.range(1000).select(F.lit(1).alias("k"), (F.col("id") * 70_000).alias("t"), F.lit(1).alias("n"))
    week = 7 * 86_400_000
    found = trailing_sums(amounts.select("k", "t"), interval_totals(amounts, ["k"], "t", "n", levels_for(week)), ["k"], "t", {"week": week, "hour": HOUR}, levels_for(week))
    rows = found.collect()
    assert sorted((r["week"], r["hour"]) for r in rows) == sorted((n, min(n, 51)) for n in range(1000))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
