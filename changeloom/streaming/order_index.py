"""Find everything the log holds on one order without reading the whole log.

The index lists every changed row under its order code, sorted by code, with
Bloom filters and small row groups, so that a lookup opens only the few row
groups that can hold the code. A run adds the messages that came in since the
last one as a part of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions import times
from changeloom.operators.envelope import object_messages
from changeloom.schemas import POSITION
from changeloom.session import shared_work_dir
from changeloom.sources.log import read_log, table_path
from changeloom.streaming.ledger import OnceJob, scope_of

ROW_GROUP_BYTES = 8 << 20
TRACE = [*POSITION, "pos", "born_ts", "table_name", "type", "es_time", "status"]


def order_entries(log: DataFrame) -> DataFrame:
    """Every changed row that names an order: its code, place, times, table, type and status."""
    messages = object_messages(log, ["table", "type", "es", "data"], data_fields=["out_order_code", "status"])
    rows = messages.select(*POSITION, "born_ts", F.col("table").alias("table_name"), "type", times.instant("es").alias("es_time"), F.posexplode("data").alias("pos", "row"))
    return rows.where("row.out_order_code IS NOT NULL").select(F.col("row.out_order_code").alias("out_order_code"), *TRACE[:-1], F.col("row.status").alias("status"))


class OrderIndex(OnceJob):
    """The index under `path`; `update` adds what is new in a log, `trace` looks an order up."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path.rstrip('/')}/ledger", scope_of(path))
        self.path = path.rstrip("/")

    def write(self, fresh: DataFrame, part: str) -> None:
        # The place after the code lets an order with very many rows fill several files.
        rows = order_entries(fresh).repartitionByRange("out_order_code", *POSITION, "pos").sortWithinPartitions("out_order_code", *POSITION, "pos")
        writer = rows.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.bloom.filter.enabled#out_order_code", "true")
        writer.parquet(f"{self.path}/rows/{part}")

    def update(self, log_path: str) -> None:
        """Read the log's files that are new since the last update."""
        self.start(read_log(self.spark, log_path, streaming=True), f"{self.path}/checkpoint", available_now=True).awaitTermination()

    def trace(self, out_order_code: str) -> DataFrame:
        """All changed rows of one order; none if the log lacks it."""
        return self.spark.read.parquet(f"{self.path}/rows").where(F.col("out_order_code") == F.lit(out_order_code)).select(*TRACE)


def order_trace(spark: SparkSession, tables_dir: str, out_order_code: str = "SO000000000001") -> DataFrame:
    """Everything the log holds on one order, found through an index of the log."""
    index = OrderIndex(spark, shared_work_dir(spark, "order-index"))
    index.update(table_path(tables_dir, "binlog_messages"))
    return index.trace(out_order_code)
