"""Republish parsed change messages to one topic per source table, exactly once.

Each micro-batch keeps the positions not yet forwarded (position ledger),
routes each message to 'ods.<table>' (or 'ods.unrouted'), writes the records
as partition `batch_id=N` of the output log, partitioned by topic inside,
sends bad bodies to the reject table, and records the positions. A
redelivered batch rewrites its own partition; a replay in a later batch is
skipped; nothing waits on a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.envelope import distinct_messages, parse_envelopes
from changeloom.operators.routing import publishable
from changeloom.schemas import LOG_COLUMNS, POSITION
from changeloom.sources.log import read_log
from changeloom.streaming.ledger import OnceJob, scope_of


def forward_records(batch: DataFrame, prefix: str = "ods.", unrouted: str = "ods.unrouted") -> tuple[DataFrame, DataFrame]:
    """(records, rejects) for a batch of log rows, one record per distinct position."""
    parsed = parse_envelopes(batch, ["table", "type"], strict=False, keep=LOG_COLUMNS, text_fields=["table", "type"])
    good = parsed.where(F.col("fault").isNull())
    records = distinct_messages(good.select(*POSITION, "table", "type", "key", "value"))
    out = publishable(
        records.select(
            F.coalesce(F.concat(F.lit(prefix), F.col("table")), F.lit(unrouted)).alias("topic"),
            F.coalesce(F.col("type"), F.lit("")).alias("tag"),
            "key",
            "value",
        )
    )
    rejects = distinct_messages(parsed.where(F.col("fault").isNotNull()).select(*POSITION, F.col("fault").alias("reason")))
    return out, rejects


# Shares that a topic's records are dealt out in; small ones are put together again.
SHARES = 64


class ForwardJob(OnceJob):
    def __init__(self, spark: SparkSession, out_path: str, reject_path: str, ledger_path: str, scope: str):
        super().__init__(spark, ledger_path, scope)
        self.out_path = out_path.rstrip("/")
        self.reject_path = reject_path.rstrip("/")

    def write(self, fresh: DataFrame, part: str) -> None:
        # The batch is read once for each output: a cached copy holds every body unpacked and takes the memory that the tasks need.
        records, rejects = forward_records(fresh)
        # Few files per topic and batch; large topics are split over several tasks, whatever tasks their records come from.
        share = F.pmod(F.xxhash64("key", "value"), F.lit(SHARES))
        records.withColumn("share", share).hint("rebalance", "topic", "share").drop("share").write.mode("overwrite").partitionBy("topic").parquet(f"{self.out_path}/{part}")
        rejects.write.mode("overwrite").parquet(f"{self.reject_path}/{part}")


def run_forward_stream(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    reject_path: str,
    checkpoint_path: str,
    state_path: str,
    available_now: bool = False,
    trigger_seconds: int = 3,
    max_files_per_trigger: int | None = None,
):
    """Start forwarding; returns the StreamingQuery."""
    stream = read_log(spark, log_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    job = ForwardJob(spark, out_path, reject_path, f"{state_path.rstrip('/')}/forward/ledger", scope_of(checkpoint_path))
    return job.start(stream, checkpoint_path, trigger_seconds, available_now)


def read_forwarded(spark: SparkSession, out_path: str) -> DataFrame:
    """The forwarded records (topic, tag, key, value)."""
    return spark.read.parquet(out_path).select("topic", "tag", "key", "value")
