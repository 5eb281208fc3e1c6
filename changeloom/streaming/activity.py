"""Change activity per source table and time window, kept while the log is read.

Each micro-batch adds its own counts as one part of the report; readers sum
the parts. So windows can be read while the job runs, a message counts in its
window however late it arrives, and nothing is held back by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.envelope import accepted, distinct_messages, parse_envelopes
from changeloom.schemas import POSITION
from changeloom.sources.log import read_log
from changeloom.streaming.ledger import OnceJob, scope_of
from changeloom.streaming.parts import PartTable

WINDOW = ["table_name", "window_start", "window_end"]


def table_activity(log: DataFrame, size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Per table and window of born time: messages, changed rows and the largest message (`top`)."""
    parsed = accepted(parse_envelopes(log, ["table", "data"], strict=False, data_fields=["id"], keep=[*POSITION, "born_ts"]))
    msgs = distinct_messages(parsed.where(F.col("table").isNotNull()).select(*POSITION, "born_ts", "table", F.size("data").alias("n")))
    msgs = msgs.withColumn("n", F.when(F.col("n") >= 0, F.col("n")))
    top = F.max(F.when(F.col("n").isNotNull(), F.struct("n", "born_ts", "queue_id", "offset", "topic")))
    window = F.window("born_ts", size, slide) if slide else F.window("born_ts", size)
    counts = msgs.groupBy(F.col("table").alias("table_name"), window.alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("n"), F.lit(0)).alias("data_rows"), top.alias("top")
    )
    return counts.select("table_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "data_rows", "top")


def _add_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*WINDOW).agg(F.sum("messages").alias("messages"), F.sum("data_rows").alias("data_rows"), F.max("top").alias("top"))


class ActivityJob(OnceJob):
    def __init__(self, spark: SparkSession, out_path: str, ledger_path: str, scope: str, size: str, slide: str | None):
        super().__init__(spark, ledger_path, scope)
        self.out_path, self.size, self.slide = out_path.rstrip("/"), size, slide

    def write(self, fresh: DataFrame, part: str) -> None:
        table_activity(fresh, self.size, self.slide).write.mode("overwrite").parquet(f"{self.out_path}/{part}")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        PartTable(self.spark, self.out_path, _add_up).written()


def run_activity_stream(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    checkpoint_path: str,
    state_path: str,
    size: str = "5 seconds",
    slide: str | None = None,
    available_now: bool = False,
    trigger_seconds: int = 3,
    max_files_per_trigger: int | None = None,
):
    """Start the report; returns the StreamingQuery. `slide` makes the windows overlap."""
    stream = read_log(spark, log_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    job = ActivityJob(spark, out_path, f"{state_path.rstrip('/')}/activity/ledger", scope_of(checkpoint_path), size, slide)
    return job.start(stream, checkpoint_path, trigger_seconds, available_now)


def read_activity(spark: SparkSession, out_path: str) -> DataFrame:
    """The report so far: one row per table and window."""
    whole = PartTable(spark, out_path, _add_up).read()
    return whole.select(*WINDOW, "messages", "data_rows", *[f"top.{c}" for c in POSITION])
