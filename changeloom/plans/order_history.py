"""What became of each order: its versions over time, its statuses in turn, and pick orders that went out of step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions import times
from changeloom.operators.folds import ordered_fold
from changeloom.operators.materialize import materialize
from changeloom.operators.sessions import previous_value
from changeloom.operators.typed import declared_columns, typed_values
from changeloom.plans.order_flow import LAST_MS, ORDER, PICK, changed_rows
from changeloom.session import shared_work_dir
from changeloom.sources.log import read_log, read_table, table_path

CHANGE_ORDER = ["es", "born_ts", "topic", "queue_id", "offset", "pos"]
BUCKET_MS = 600_000


def _changes(spark: SparkSession, tables_dir: str, table: str, fields: list[str]) -> DataFrame:
    """Changes of a table's rows with an integer id, as `key`."""
    rows = changed_rows(read_log(spark, table_path(tables_dir, "binlog_messages")), fields)
    rows = rows.where((F.col("table") == table) & ~F.col("isDdl") & F.col("type").isin("INSERT", "UPDATE", "DELETE"))
    text = F.trim("row.id")
    return rows.withColumn("key", F.when(times.is_integer_text(text), text.try_cast("bigint"))).where("key IS NOT NULL")


def order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each outbound order with the time it held, written as table out_order_versions.

    Of changes at the same time only the last counts. A change that repeats
    the version before it starts none; a deletion ends the open version.
    """
    columns = [c for c in declared_columns(read_table(spark, tables_dir, "table_columns"), ORDER)]
    changes = _changes(spark, tables_dir, ORDER, [c for c, _, _ in columns]).where(F.col("es").between(0, LAST_MS))
    last = changes.groupBy("key", "es").agg(F.max_by(F.struct("type", "row"), F.struct(*CHANGE_ORDER)).alias("last"))
    values = F.struct(*typed_values(F.col("last.row"), [c for c in columns if c[0] != "id"]))
    state = F.struct((F.col("last.type") == "DELETE").alias("deleted"), F.when(F.col("last.type") != "DELETE", values).alias("values"))
    states = materialize(last.select("key", "es", state.alias("state")), "order-changes")

    before = previous_value(states, ["key"], "es", "state", BUCKET_MS, "before")
    turns = before.where(~F.col("state").eqNullSafe(F.col("before"))).select("key", "es", "state", (-F.col("es")).alias("back"))
    ended = previous_value(materialize(turns, "order-turns"), ["key"], "back", "es", BUCKET_MS, "next")
    versions = ended.where("NOT state.deleted").select(
        F.col("key").alias("id"), times.instant("es").alias("valid_from"), times.instant("next").alias("valid_to"), "state.values.*"
    )
    path = f"{shared_work_dir(spark, 'versions')}/{ORDER}_versions"
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


NO_STATUS = {"first_status": None, "last_status": None, "changes": 0, "seen": []}


def next_status(state: dict, row: dict) -> dict:
    """Fold step: count a change where the status differs from the one before."""
    status = row["status"]
    if not state["seen"]:
        return {"first_status": status, "last_status": status, "changes": 0, "seen": [status]}
    if status == state["last_status"]:
        return state
    seen = state["seen"] if status in state["seen"] else [*state["seen"], status]
    return {**state, "last_status": status, "changes": state["changes"] + 1, "seen": seen}


def join_statuses(earlier: dict, later: dict) -> dict:
    """The fold of two spans that follow each other."""
    turn = earlier["last_status"] != later["first_status"]
    return {
        "first_status": earlier["first_status"], "last_status": later["last_status"],
        "changes": earlier["changes"] + later["changes"] + turn, "seen": sorted({*earlier["seen"], *later["seen"]}),
    }


def order_status_fold(spark: SparkSession, tables_dir: str, start: dict = NO_STATUS, step=next_status, merge=join_statuses) -> DataFrame:
    """Per order code: first and last status, status changes, and returns to an earlier status.

    A status is new once and every other change goes back to one seen before,
    so returns are the changes beyond the new statuses. Give `start`, `step`
    and `merge` (None if spans can't be joined) to count otherwise.
    """
    rows = changed_rows(read_log(spark, table_path(tables_dir, "binlog_messages")), ["out_order_code", "status"])
    rows = rows.where((F.col("table") == ORDER) & F.col("type").isin("INSERT", "UPDATE"))
    rows = rows.select(F.col("row.out_order_code").alias("out_order_code"), F.col("row.status").alias("status"), *CHANGE_ORDER).distinct()
    schema = "first_status string, last_status string, changes bigint, seen array<string>"
    bucket = F.col("es") - F.pmod("es", F.lit(BUCKET_MS))
    folded = ordered_fold(rows.dropna(subset=["out_order_code", "status"]), ["out_order_code"], CHANGE_ORDER, start, step, schema, merge, bucket)
    returns = F.greatest(F.col("changes") - F.size("seen") + 1, F.lit(0)).cast("bigint")
    return folded.select("out_order_code", "first_status", "last_status", "changes", returns.alias("returns"))


def pick_order_sync_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick orders whose state in the change log and in the warehouse's own table is not the same.

    Where the table holds several rows of one id, a difference in any counts.
    """
    kinds = {"generate_time": "bigint", "out_order_code": "string", "pick_order_code": "string", "plan_amount": "bigint"}
    changes = _changes(spark, tables_dir, PICK, ["id", *kinds])
    last = changes.groupBy(F.col("key").alias("id")).agg(F.max_by(F.struct("type", "row"), F.struct(*CHANGE_ORDER)).alias("last"))

    def value(name: str, kind: str):
        text = F.col(f"last.row.{name}")
        return text if kind == "string" else F.when(times.is_integer_text(F.trim(text)), F.trim(text).try_cast(kind))

    logged = last.where("last.type <> 'DELETE'").select("id", F.struct(*[value(c, k).alias(c) for c, k in kinds.items()]).alias("logged"))
    table = read_table(spark, tables_dir, "pick_orders").where("id IS NOT NULL")
    stored = table.select("id", F.struct(*[F.col(c).cast(k).alias(c) for c, k in kinds.items()]).alias("stored")).distinct()
    differing = F.array_compact(F.array(*[F.when(~F.col(f"logged.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in kinds]))
    both = logged.join(stored, "id", "full").where(~F.col("logged").eqNullSafe(F.col("stored")))
    state = F.when(F.col("logged").isNull(), "missing_in_log").when(F.col("stored").isNull(), "missing_in_table").otherwise("different")
    found = both.select("id", state.alias("state"), F.explode_outer(F.when(state == "different", differing)).alias("name"))
    names = F.array_sort(F.collect_set("name"))
    return found.groupBy("id", "state").agg(names.alias("names")).select("id", "state", F.when(F.col("state") == "different", F.col("names")).alias("differing"))
