"""The log put into another order under new numbers: all feeds as one, or every order's changes in one queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.envelope import object_messages
from changeloom.operators.numbering import file_bases, numbered, write_in_order
from changeloom.schemas import LOG_SCHEMA, POSITION
from changeloom.session import folder_names, path_status, shared_work_dir
from changeloom.sources.log import read_log, table_path

REPLAY_ORDER = ["born_ts", *POSITION]
ORDER_CHANGES = (
    "queue_id int, time decimal(38,0), born_ts timestamp, source_topic string, source_queue_id int, source_offset long, pos int, "
    "out_order_code string, source_table string, type string, row map<string,string>"
)
CHANGE_ORDER = ["queue_id", "time", "born_ts", "source_topic", "source_queue_id", "source_offset", "pos"]


def write_merged_log(log: DataFrame, path: str) -> DataFrame:
    """Write all feeds as one log in replay order, each message once; returns it with its number `seq`, from 1."""
    write_in_order(log.select(*LOG_SCHEMA.fieldNames()), REPLAY_ORDER, path, once=True)
    merged = numbered(log.sparkSession, path, LOG_SCHEMA, file_bases(log.sparkSession, path, REPLAY_ORDER), number="seq")
    return merged.withColumn("seq", F.col("seq") + 1)


def replay_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every message in one log of all feeds, ordered by born time and position."""
    merged = write_merged_log(read_log(spark, table_path(tables_dir, "binlog_messages")), f"{shared_work_dir(spark, 'merged')}/log")
    return merged.select("seq", *POSITION, "born_ts")


def order_changes(log: DataFrame, queues: int) -> DataFrame:
    """Every changed row that names an order, with its row image and the queue its order belongs to."""
    messages = object_messages(log, ["table", "type", "es", "data"], any_es=True)
    # Microseconds; a decimal, as any integer can stand for the binlog time.
    time = F.coalesce(F.col("es").cast("decimal(38,0)") * 1000, F.unix_micros("born_ts").cast("decimal(38,0)")).cast("decimal(38,0)")
    rows = messages.select(*POSITION, "born_ts", "table", "type", time.alias("time"), F.posexplode("data").alias("pos", "row"))
    code = F.try_element_at("row", F.lit("out_order_code"))
    return rows.where(code.isNotNull()).select(
        F.pmod(F.xxhash64(code), F.lit(queues)).cast("int").alias("queue_id"), "time", "born_ts", F.col("topic").alias("source_topic"),
        F.col("queue_id").alias("source_queue_id"), F.col("offset").alias("source_offset"), "pos", code.alias("out_order_code"), F.col("table").alias("source_table"), "type", "row",
    )


class OrderKeyedLog:
    """A log of changes keyed by order: every order has one queue, and each queue's offsets run without gaps.

    A batch is a folder with its records and, written last, the offsets they
    got. Only batches with both can be seen, so a failed attempt leaves
    nothing; a batch that is published already is left as it is. One writer
    publishes at a time.
    """

    def __init__(self, spark: SparkSession, path: str, queues: int = 8):
        self.spark, self.path, self.queues = spark, path.rstrip("/"), queues

    def _batches(self) -> list[str]:
        return [n for n in folder_names(self.spark, self.path) if path_status(self.spark, f"{self.path}/{n}/offsets/_SUCCESS")]

    def _offsets(self) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{n}/offsets" for n in self._batches()])

    def publish(self, log: DataFrame, batch_id: str) -> bool:
        """Append the changes of some log rows; False if this batch was published before."""
        name = f"batch={batch_id}"
        if name in self._batches():
            return False
        target = f"{self.path}/{name}"
        changes = order_changes(log, self.queues)
        changes.repartitionByRange(*CHANGE_ORDER).sortWithinPartitions(*CHANGE_ORDER).write.mode("overwrite").parquet(f"{target}/records")
        bases = file_bases(self.spark, f"{target}/records", CHANGE_ORDER, ["queue_id"])
        held = self.spark.read.parquet(f"{target}/records").groupBy("queue_id").agg(F.count("*").alias("held"))
        if self._batches():
            next_offset = self._offsets().groupBy("queue_id").agg(F.max("next_offset").alias("start"))
        else:
            next_offset = held.select("queue_id", F.lit(0).cast("long").alias("start"))
        begun = held.join(next_offset, "queue_id", "left").select("queue_id", F.coalesce("start", F.lit(0)).alias("start"), "held")
        placed = bases.join(begun, "queue_id").select("file", "queue_id", (F.col("base") + F.col("start")).alias("base"), (F.col("start") + F.col("held")).alias("next_offset"))
        placed.write.mode("overwrite").parquet(f"{target}/offsets")
        return True

    def read(self) -> DataFrame:
        """All published records with their `offset`; there has to be a batch."""
        records = [f"{self.path}/{n}/records" for n in self._batches()]
        return numbered(self.spark, records, ORDER_CHANGES, self._offsets().select("file", "queue_id", "base"), ["queue_id"], "offset")


def rekey_by_order(spark: SparkSession, tables_dir: str, queues: int = 8) -> DataFrame:
    """The log's changes republished so that all changes of an order stand in one queue, in order."""
    keyed = OrderKeyedLog(spark, f"{shared_work_dir(spark, 'orders')}/log", queues)
    keyed.publish(read_log(spark, table_path(tables_dir, "binlog_messages")), "0")
    return keyed.read().select("queue_id", "offset", "out_order_code", "source_topic", "source_queue_id", "source_offset", "pos")
