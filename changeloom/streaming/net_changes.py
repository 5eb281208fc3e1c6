"""One net change per row and hour, kept while the log is read.

Tables fed from the log then take one write per row and hour instead of one
per change. Each micro-batch adds its first and last change of every row and
hour; readers take the first and last of all parts, so a change counts in its
hour however late it arrives and whatever batch it comes in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions import times
from changeloom.operators.envelope import object_messages
from changeloom.operators.folds import State, ordered_fold, ordered_reduce
from changeloom.schemas import POSITION
from changeloom.sources.log import read_log
from changeloom.streaming.ledger import OnceJob, scope_of
from changeloom.streaming.parts import PartTable

ROW_HOUR = ["table_name", "row_id", "hour_start"]
ORDER = ["es", "born_ts", *POSITION, "pos"]


def row_changes_by_hour(log: DataFrame) -> DataFrame:
    """Every inserted, updated or deleted row: its table, id and hour, its place in the order of changes, its type and image."""
    messages = object_messages(log, ["table", "type", "isDdl", "es", "data"])
    used = messages.where((F.col("isDdl") == F.lit(False)) & F.col("table").isNotNull() & F.col("es").isNotNull() & F.col("type").isin("INSERT", "UPDATE", "DELETE"))
    rows = used.select(F.col("table").alias("table_name"), "type", "es", "born_ts", *POSITION, F.posexplode("data").alias("pos", "row"))
    rows = rows.withColumn("row_id", F.try_element_at("row", F.lit("id"))).where("row_id IS NOT NULL")
    return rows.select("table_name", "row_id", times.instant(times.floor_ms("es", times.HOUR_MS)).alias("hour_start"), *ORDER, "type", "row")


def summed_up(changes: DataFrame) -> DataFrame:
    """First and last change and their number per row and hour; takes changes or its own results."""
    if "changes" not in changes.columns:
        change = F.struct(*ORDER, "type")
        return changes.groupBy(*ROW_HOUR).agg(F.min(change).alias("first"), F.max(change).alias("last"), F.count("*").alias("changes"))
    return changes.groupBy(*ROW_HOUR).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("changes").alias("changes"))


class NetChangeJob(OnceJob):
    def __init__(self, spark: SparkSession, out_path: str, ledger_path: str, scope: str, changes_path: str | None):
        super().__init__(spark, ledger_path, scope)
        self.out, self.changes_path = PartTable(spark, out_path, summed_up), changes_path

    def write(self, fresh: DataFrame, part: str) -> None:
        changes = row_changes_by_hour(fresh)
        if self.changes_path:
            path = f"{self.changes_path.rstrip('/')}/{part}"
            changes.write.mode("overwrite").parquet(path)
            changes = self.spark.read.schema(changes.schema).parquet(path)
        summed_up(changes).write.mode("overwrite").parquet(f"{self.out.path}/{part}")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        self.out.written()


def run_net_changes_stream(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    checkpoint_path: str,
    state_path: str,
    changes_path: str | None = None,
    available_now: bool = False,
    trigger_seconds: int = 3,
    max_files_per_trigger: int | None = None,
):
    """Start folding changes; returns the StreamingQuery. With `changes_path` the changes are kept there for other folds."""
    job = NetChangeJob(spark, out_path, f"{state_path.rstrip('/')}/net-changes/ledger", scope_of(checkpoint_path), changes_path)
    return job.start(read_log(spark, log_path, streaming=True, max_files_per_trigger=max_files_per_trigger), checkpoint_path, trigger_seconds, available_now)


def read_net_changes(spark: SparkSession, out_path: str) -> DataFrame:
    """The net changes so far. A row that is inserted and deleted within an hour has none there."""
    found = PartTable(spark, out_path, summed_up).read()
    created, gone = F.col("first.type") == "INSERT", F.col("last.type") == "DELETE"
    kind = F.when(gone, "DELETE").when(created, "INSERT").otherwise("UPDATE")
    return found.where(~(created & gone)).select(*ROW_HOUR, kind.alias("net_type"), "changes", *[F.col(f"last.{c}").alias(c) for c in [*POSITION, "pos"]])


def fold_changes(spark: SparkSession, changes_path: str, start: State, step: Callable[[State, dict], dict], state_schema: str | T.StructType) -> DataFrame:
    """The kept changes of each row and hour so far, folded in order by the caller's step from the caller's start."""
    return ordered_fold(spark.read.parquet(changes_path).drop("batch_id"), ROW_HOUR, ORDER, start, step, state_schema)


def reduce_changes(spark: SparkSession, changes_path: str, step: Callable[[dict, dict], dict]) -> DataFrame:
    """The kept changes of each row and hour so far, brought down to one by the caller's step for two changes."""
    return ordered_reduce(spark.read.parquet(changes_path).drop("batch_id"), ROW_HOUR, ORDER, step)
