"""What warehouses have to do: open orders by the hour, the picking load that new orders meet, and each order's current state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.functions import times
from changeloom.operators.envelope import object_messages
from changeloom.operators.interval_sums import interval_totals, levels_for, trailing_sums
from changeloom.operators.materialize import materialize
from changeloom.operators.routing import publish
from changeloom.plans.order_flow import DETAIL, ORDER, PICK, WAYBILL
from changeloom.schemas import POSITION
from changeloom.session import shared_work_dir
from changeloom.sources.log import read_log, read_table, table_path

SPANS = {"load_hour": 3_600, "load_day": 86_400, "load_week": 604_800}
SHORTEST, LONGEST = 60, 30 * 86_400


def _events(log: DataFrame, tables: list[str]) -> DataFrame:
    """(topic, table, type, es, code) of every changed row with an order code in some tables."""
    messages = object_messages(log, ["table", "type", "es", "data"], data_fields=["out_order_code"]).where(F.col("es").isNotNull() & F.col("table").isin(tables))
    rows = messages.select("topic", "table", "type", "es", F.explode("data.out_order_code").alias("code"))
    return rows.where("code IS NOT NULL").groupBy("topic", "table", "type", "code").agg(F.min("es").alias("es"))


def order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse and hour: orders opened, orders closed by a waybill or their deletion, and orders open at its end."""
    events = materialize(_events(read_log(spark, table_path(tables_dir, "binlog_messages")), [ORDER, WAYBILL]), "order-events")
    warehouses = read_table(spark, tables_dir, "warehouses").select("topic", "warehouse_id").distinct()
    own = events.where(F.col("table") == ORDER).join(warehouses, "topic").groupBy("warehouse_id", "code").agg(
        F.min(F.when(F.col("type") == "INSERT", F.col("es"))).alias("opened"), F.min(F.when(F.col("type") == "DELETE", F.col("es"))).alias("deleted")
    )
    shipped = events.where((F.col("table") == WAYBILL) & (F.col("type") == "INSERT")).groupBy("code").agg(F.min("es").alias("shipped"))
    # The earlier of both ends an order; one that lies before its opening ends it at once.
    ended = F.least("shipped", "deleted")
    orders = own.where("opened IS NOT NULL").join(shipped, "code", "left").select("warehouse_id", "opened", F.when(ended.isNotNull(), F.greatest("opened", ended)).alias("closed"))
    moves = orders.select("warehouse_id", F.explode(F.array(F.struct(F.col("opened").alias("at"), F.lit(1).alias("n")), F.struct(F.col("closed").alias("at"), F.lit(-1).alias("n")))).alias("move")).where("move.at IS NOT NULL")
    hours = moves.groupBy("warehouse_id", times.instant(times.floor_ms("move.at", times.HOUR_MS)).alias("hour_start")).agg(
        F.count(F.when(F.col("move.n") > 0, 1)).alias("opened"), F.count(F.when(F.col("move.n") < 0, 1)).alias("closed")
    )
    so_far = Window.partitionBy("warehouse_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.withColumn("open_orders", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def pick_load_at_order(spark: SparkSession, tables_dir: str, spans_s: Mapping[str, int] = SPANS) -> DataFrame:
    """Per new order: pieces planned for picking in its warehouse in each time span before it came in.

    `spans_s` names the result columns and gives their spans in seconds, from a minute to 30 days.
    """
    if not all(SHORTEST <= s <= LONGEST for s in spans_s.values()):
        raise ValueError("spans have to lie between a minute and 30 days")
    warehouses = read_table(spark, tables_dir, "warehouses").select("topic", "warehouse_id").distinct()
    inserts = _events(read_log(spark, table_path(tables_dir, "binlog_messages")), [ORDER]).where(F.col("type") == "INSERT")
    orders = materialize(inserts.join(warehouses, "topic").groupBy("warehouse_id", F.col("code").alias("out_order_code")).agg(F.min("es").alias("entered")), "entered-orders")
    first, last = orders.agg(F.min("entered"), F.max("entered")).first()
    longest = 1000 * max(spans_s.values())
    # Only picks within reach of an order are read.
    picks = read_table(spark, tables_dir, "pick_orders").where(F.col("generate_time").between((first or 0) - longest, last or 0))
    levels = levels_for(longest)
    totals = interval_totals(picks.select("id", "warehouse_id", "generate_time", "plan_amount").distinct(), ["warehouse_id"], "generate_time", "plan_amount", levels)
    loads = trailing_sums(orders, totals, ["warehouse_id"], "entered", {name: 1000 * s for name, s in spans_s.items()}, levels)
    return loads.select("warehouse_id", "out_order_code", times.instant("entered").alias("entered_at"), *spans_s)


def order_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order with its lines, pick orders and waybills; written as a table and published to MsgFromDwd."""
    fields = ["id", "out_order_code", "status", "amount", "plan_amount", "weight_g"]
    messages = object_messages(read_log(spark, table_path(tables_dir, "binlog_messages")), ["table", "type", "isDdl", "es", "data"], any_es=True, data_fields=fields)
    used = messages.where((F.col("isDdl") == F.lit(False)) & F.col("es").isNotNull() & F.col("type").isin("INSERT", "UPDATE", "DELETE") & F.col("table").isin(ORDER, DETAIL, PICK, WAYBILL))
    number = lambda text: F.when(F.trim(text).rlike(times.INTEGER_TEXT), F.trim(text).try_cast("bigint"))
    rows = used.select("table", "type", "es", "born_ts", *POSITION, F.posexplode("data").alias("pos", "row")).withColumn("id", number(F.col("row.id"))).where("id IS NOT NULL")
    last = rows.groupBy("table", "id").agg(F.max_by(F.struct("type", "row"), F.struct("es", "born_ts", *POSITION, "pos")).alias("last"))
    current = materialize(last.where("last.type <> 'DELETE'").select("table", "id", "last.row"), "current-rows")
    measures = {DETAIL: ("lines", "pieces", "amount"), PICK: ("pick_orders", "planned", "plan_amount"), WAYBILL: ("waybills", "weight_g", "weight_g")}
    facts = [column for table, (count, total, field) in measures.items() for column in (
        F.count(F.when(F.col("table") == table, 1)).alias(count), F.coalesce(F.sum(F.when(F.col("table") == table, number(F.col(f"row.{field}")))), F.lit(0)).alias(total))]
    names = [n for count, total, _ in measures.values() for n in (count, total)]
    parts = current.where((F.col("table") != ORDER) & F.col("row.out_order_code").isNotNull()).groupBy(F.col("row.out_order_code").alias("out_order_code")).agg(*facts)
    orders = current.where(F.col("table") == ORDER).select("id", "row.out_order_code", "row.status")
    wide = orders.join(parts, "out_order_code", "left").select("id", "out_order_code", "status", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    work = shared_work_dir(spark, "order-details")
    wide.write.parquet(f"{work}/dwd_orders")
    written = spark.read.schema(wide.schema).parquet(f"{work}/dwd_orders")
    publish(written.select(F.lit("MsgFromDwd").alias("topic"), F.lit("dwd_orders").alias("tag"), F.col("id").cast("string").cast("binary").alias("key"), F.to_json(F.struct("*")).cast("binary").alias("value")), f"{work}/log")
    return written
