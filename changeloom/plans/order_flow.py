"""How orders and stock move through the warehouses: latencies, missing waybills, retries and bin movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions import times
from changeloom.operators.envelope import accepted, parse_envelopes
from changeloom.operators.materialize import materialize
from changeloom.schemas import POSITION
from changeloom.sources.log import read_log, read_table, table_path

ORDER, DETAIL, PICK, WAYBILL, MOVE = "out_order", "out_order_details", "dwd_wms_pick_order", "waybill", "inventory_move"
LAST_MS = 253_402_300_799_999  # the end of year 9999
HOUR_MS = times.HOUR_MS


def _integer(text: Column | str) -> Column:
    return F.when(times.is_integer_text(text), F.col(text).try_cast("bigint") if isinstance(text, str) else text.try_cast("bigint"))


def changed_rows(log: DataFrame, fields: list[str]) -> DataFrame:
    """Every changed row with its message's table, type, isDdl and integer es (given as a number or as text)."""
    parsed = accepted(parse_envelopes(
        log, ["table", "type", "isDdl", "es", "data"], strict=False, data_fields=fields, keep=[*POSITION, "born_ts"], text_fields=("es",)
    )).withColumn("es", _integer("es"))
    return parsed.where("es IS NOT NULL").select(*POSITION, "born_ts", "table", "type", "isDdl", "es", F.posexplode("data").alias("pos", "row"))


def _first_events(log: DataFrame, tables: list[str]) -> DataFrame:
    """Per order code, the earliest insert (epoch ms) into each of the tables; replays and retries change nothing."""
    rows = changed_rows(log, ["out_order_code"]).where((F.col("type") == "INSERT") & F.col("table").isin(tables) & F.col("es").between(0, LAST_MS))
    first = [F.min(F.when(F.col("table") == t, F.col("es"))).alias(t) for t in tables]
    return rows.where("row.out_order_code IS NOT NULL").groupBy(F.col("row.out_order_code").alias("out_order_code")).agg(*first)


def order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inserted order code: milliseconds from its insert to its first detail line, pick order and waybill."""
    first = _first_events(read_log(spark, table_path(tables_dir, "binlog_messages")), [ORDER, DETAIL, PICK, WAYBILL])
    after = [(F.col(t) - F.col(ORDER)).alias(name) for t, name in ((DETAIL, "detail_ms"), (PICK, "pick_ms"), (WAYBILL, "waybill_ms"))]
    return first.where(F.col(ORDER).isNotNull()).select("out_order_code", times.instant(ORDER).alias("inserted_at"), *after)


def waybill_coverage(spark: SparkSession, tables_dir: str, hours: int = 4) -> DataFrame:
    """Picked orders without a waybill `hours` after their pick order, as far as the log reaches."""
    log = read_log(spark, table_path(tables_dir, "binlog_messages"))
    end = log.agg(F.max(F.unix_micros("born_ts"))).first()[0]
    deadline = F.col(PICK) + hours * HOUR_MS
    late = _first_events(log, [PICK, WAYBILL]).where((deadline * 1000 <= F.lit(end)) & (F.col(WAYBILL).isNull() | (F.col(WAYBILL) > deadline)))
    return late.select("out_order_code", times.instant(PICK).alias("picked_at"), times.instant(WAYBILL).alias("waybill_at"))


def daily_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse and local day: orders entered, their pieces, and how many were picked and given a waybill.

    An order belongs to the warehouses whose topics insert it; details, pick
    orders and waybills count from any topic. Repeated rows collapse first,
    then each code becomes one row that lists at most one entry per topic, so
    the log is parsed once and nothing is joined on order codes.
    """
    rows = changed_rows(read_log(spark, table_path(tables_dir, "binlog_messages")), ["id", "out_order_code", "amount"])
    rows = rows.where((F.col("type") == "INSERT") & F.col("table").isin(ORDER, DETAIL, PICK, WAYBILL) & F.col("es").between(0, LAST_MS))
    order, detail = F.col("table") == ORDER, F.col("table") == DETAIL
    events = rows.where("row.out_order_code IS NOT NULL").groupBy(
        F.col("row.out_order_code").alias("code"), "table", F.when(order, F.col("topic")).alias("topic"),
        F.when(detail, F.col("row.id")).alias("id"), F.when(detail, F.col("row.amount")).alias("amount"),
    ).agg(F.min("es").alias("es"))
    codes = events.groupBy("code").agg(
        F.collect_list(F.when(order, F.struct("topic", "es"))).alias("entered"),
        F.coalesce(F.sum(F.when(detail, _integer("amount"))), F.lit(0)).alias("pieces"),
        *[F.max((F.col("table") == t).cast("bigint")).alias(name) for t, name in ((PICK, "picked"), (WAYBILL, "shipped"))],
    )
    facts = ["pieces", "picked", "shipped"]
    warehouses = read_table(spark, tables_dir, "warehouses").select("topic", "warehouse_id", F.coalesce("time_zone", F.lit("UTC")).alias("zone")).distinct()
    entered = codes.select("code", *facts, F.inline("entered")).join(warehouses, "topic")
    first = entered.groupBy("warehouse_id", "code", *facts).agg(F.min(F.struct("es", "zone")).alias("first"))
    day = F.to_date(times.local_wall_time("first.es", F.col("first.zone"))).alias("order_date")
    return first.groupBy("warehouse_id", day).agg(F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in facts])


def retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue and hour: messages, and how many repeat the body of an earlier one under a new offset.

    Bodies are compared as JSON objects without the top-level id and ts. The
    first message of each body is found by one aggregation; all others in its
    topic are retries, so they need not be matched with it one by one. Both
    the aggregation and the count of all messages read the bodies' hashes,
    which are written once, as hashing a body costs far more than the rest.
    """
    text = F.col("value").cast("string")
    fields = F.try_variant_get(F.try_parse_json(F.when(F.is_valid_utf8(text), text)), "$", "map<string,variant>")
    # A variant holds the fields of an object in the order of their names, at any depth.
    body = F.sha2(F.to_json(F.map_filter(fields, lambda k, _: ~k.isin("id", "ts"))), 256)
    log = read_log(spark, table_path(tables_dir, "binlog_messages"))
    # Values that hold no object have no hash. They are left out after the write, as a filter before it would parse every value again.
    sent = materialize(log.select(*POSITION, "born_ts", body.alias("body")), "message-bodies").where("body IS NOT NULL").distinct()
    first = sent.groupBy("topic", "body").agg(F.min(F.struct("born_ts", "queue_id", "offset")).alias("first")).select("topic", "first.queue_id", "first.born_ts", F.lit(1).alias("new"))
    both = sent.select("topic", "queue_id", "born_ts", F.lit(0).alias("new")).unionByName(first)
    hour = times.instant(times.floor_ms(times.epoch_ms("born_ts"), HOUR_MS)).alias("hour_start")
    counted = both.groupBy("topic", "queue_id", hour).agg(F.sum(1 - F.col("new")).alias("messages"), F.sum(1 - 2 * F.col("new")).alias("retries"))
    # A first message is in both tables: once as sent (+1) and once as new (-1).
    return counted.where("retries > 0")


def inventory_moves_by_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, bin and day: pieces moved in, out and net, from the last state of every inventory move."""
    rows = changed_rows(read_log(spark, table_path(tables_dir, "binlog_messages")), ["id", "from_bin", "to_bin", "qty", "move_time"])
    moves = rows.where((F.col("table") == MOVE) & F.col("type").isin("INSERT", "UPDATE", "DELETE") & F.col("row.id").isNotNull())
    order = F.struct("es", "born_ts", "queue_id", "offset", "pos")
    last = moves.groupBy("topic", F.col("row.id").alias("id")).agg(F.max_by(F.struct("type", "row"), order).alias("last")).where("last.type <> 'DELETE'")
    qty = F.coalesce(_integer(F.col("last.row.qty")), F.lit(0))
    day = times.utc_date(times.epoch_ms(times.parse_utc_datetime("last.row.move_time")))
    nothing = F.lit(0).cast("bigint")
    sides = F.inline(F.array(
        F.struct(F.col("last.row.from_bin").alias("bin"), nothing.alias("qty_in"), qty.alias("qty_out")),
        F.struct(F.col("last.row.to_bin").alias("bin"), qty.alias("qty_in"), nothing.alias("qty_out")),
    ))
    moved = last.select("topic", day.alias("move_date"), sides).where("bin IS NOT NULL")
    return moved.groupBy("topic", "bin", "move_date").agg(
        F.sum("qty_in").alias("qty_in"), F.sum("qty_out").alias("qty_out"), F.sum(F.col("qty_in") - F.col("qty_out")).alias("net_qty")
    )
