"""How far messages lie behind newer ones of their topic, and the watermark delay that follows from it.

Disorder is measured once for each stretch of the log and stored: a quantile
sketch of the lags per topic, the newest binlog time so far, and the place and
lag of every message that lags at all. A later stretch adds its own part, and
the delay for any share of the messages comes from the merged sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.operators.envelope import object_messages
from changeloom.operators.materialize import materialize
from changeloom.schemas import POSITION
from changeloom.session import folder_names, path_status, shared_work_dir
from changeloom.sources.log import read_log, table_path

MINUTE_US = 60_000_000
# Entries a sketch keeps at its top level: a rank error of about 0.1 %.
SKETCH_SIZE = 4096


def lags(log: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Every message's lag in ms behind the newest binlog time among it and all earlier arrivals of its topic.

    Arrival is by born time, queue and offset. `newest` has (topic, newest) of
    the log before this part. The running maximum is kept per minute and
    carried over minutes by a table of one row each, so that a busy topic
    fills many tasks.
    """
    messages = object_messages(log, ["es"]).where("es IS NOT NULL").withColumn("minute", F.floor(F.unix_micros("born_ts") / MINUTE_US))
    arrivals = Window.partitionBy("topic", "minute").orderBy("born_ts", "queue_id", "offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = materialize(messages.withColumn("reached", F.max("es").over(arrivals)), "arrivals")
    earlier = Window.partitionBy("topic").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = within.groupBy("topic", "minute").agg(F.max("es").alias("top")).withColumn("before", F.max("top").over(earlier)).drop("top")
    joined = within.join(minutes, ["topic", "minute"])
    joined = joined.withColumn("newest", F.lit(None).cast("long")) if newest is None else joined.join(newest, "topic", "left")
    return joined.select(*POSITION, "born_ts", "es", (F.greatest("reached", "before", "newest") - F.col("es")).alias("lag_ms"))


class DisorderRecord:
    """Measured disorder under `path`, one part for each stretch of the log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _parts(self) -> list[str]:
        return [n for n in folder_names(self.spark, self.path) if path_status(self.spark, f"{self.path}/{n}/topics/_SUCCESS")]

    def topics(self) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{n}/topics" for n in self._parts()])

    def add(self, log: DataFrame, name: str) -> bool:
        """Measure a stretch of the log that follows all measured ones; False if it was added before."""
        part = f"part={name}"
        known = self._parts()
        if part in known:
            return False
        newest = self.topics().groupBy("topic").agg(F.max("newest").alias("newest")) if known else None
        measured = materialize(lags(log, newest), "lags")
        measured.where("lag_ms > 0").write.mode("overwrite").parquet(f"{self.path}/{part}/lagging")
        summary = measured.groupBy("topic").agg(F.count("*").alias("messages"), F.max("es").alias("newest"), F.kll_sketch_agg_bigint("lag_ms", SKETCH_SIZE).alias("sketch"))
        summary.write.mode("overwrite").parquet(f"{self.path}/{part}/topics")
        return True

    def delays(self, share: float) -> DataFrame:
        """(topic, messages, delay_ms): the delay that covers `share` of each topic's messages."""
        merged = self.topics().groupBy("topic").agg(F.sum("messages").alias("messages"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
        return merged.select("topic", "messages", F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias("delay_ms"))

    def late(self, delays: DataFrame) -> DataFrame:
        """Messages that lag more than their topic's delay."""
        lagging = self.spark.read.parquet(*[f"{self.path}/{n}/lagging" for n in self._parts()])
        return lagging.join(delays.select("topic", "delay_ms"), "topic").where("lag_ms > delay_ms").drop("delay_ms")


def watermark_delay(spark: SparkSession, tables_dir: str, share: float = 0.99) -> DataFrame:
    """Per topic the watermark delay that covers `share` of its messages, and how many are later; those are written to a late table."""
    work = shared_work_dir(spark, "disorder")
    record = DisorderRecord(spark, f"{work}/record")
    record.add(read_log(spark, table_path(tables_dir, "binlog_messages")), "0")
    delays = materialize(record.delays(share), "delays")
    record.late(delays).write.parquet(f"{work}/late")
    late = spark.read.parquet(f"{work}/late").groupBy("topic").agg(F.count("*").alias("late"))
    return delays.join(late, "topic", "left").select("topic", "messages", "delay_ms", F.coalesce("late", F.lit(0)).alias("late"))
