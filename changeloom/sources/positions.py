"""Where a consumer group starts in each queue, and where it stands after a read.

A group's stored positions are kept under a folder, one version for each
delivered batch. A version is written after its batch's messages are
delivered, so a failed read leaves the positions as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.session import folder_names, path_status
from changeloom.sources.log import start_positions

QUEUE = ["topic", "queue_id"]
RESETS = {"latest": "latest_offset", "earliest": "earliest_offset", "timestamp": "timestamp_offset"}


def starting_offsets(log: DataFrame, offsets: DataFrame, consumer_group: str, reset: str = "latest", at: Column | str | None = None) -> DataFrame:
    """(topic, queue_id, start) of every queue of the log for a consumer group.

    A queue starts at the group's stored next offset. Where none is stored, or
    a negative one, `reset` decides: the latest position, the earliest one or
    (for timestamp) the first message born at or after `at`.
    """
    if reset not in RESETS:
        raise ValueError(f"reset must be one of {', '.join(RESETS)}, not {reset!r}")
    if reset == "timestamp" and at is None:
        raise ValueError("a timestamp reset needs a time")
    stored = offsets.where((F.col("consumer_group") == consumer_group) & (F.col("next_offset") >= 0)).groupBy(*QUEUE).agg(F.max("next_offset").alias("stored"))
    reached = start_positions(log, at if reset == "timestamp" else None).select(*QUEUE, F.col(RESETS[reset]).alias("reached"))
    return reached.join(stored, QUEUE, "left").select(*QUEUE, F.coalesce("stored", "reached").alias("start"))


def from_start(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Log rows at or after their queue's start; a queue that has none is read whole."""
    return log.join(starts, QUEUE, "left").where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).select(*log.columns)


class GroupPositions:
    """A consumer group's next offset per queue, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str, consumer_group: str):
        self.spark, self.path, self.consumer_group = spark, path.rstrip("/"), consumer_group

    def last_version(self) -> int:
        """The newest completely written version, or -1."""
        found = sorted((int(n.removeprefix("version=")) for n in folder_names(self.spark, self.path) if n.startswith("version=")), reverse=True)
        return next((n for n in found if path_status(self.spark, f"{self.path}/version={n}/_SUCCESS")), -1)

    def read(self) -> DataFrame | None:
        """(consumer_group, topic, queue_id, next_offset, updated_at), or None before the first read."""
        n = self.last_version()
        return None if n < 0 else self.spark.read.parquet(f"{self.path}/version={n}")

    def save(self, next_offsets: DataFrame, version: int) -> None:
        """Store (topic, queue_id, next_offset) as a version; storing it again replaces it."""
        next_offsets.select(F.lit(self.consumer_group).alias("consumer_group"), *QUEUE, "next_offset", F.current_timestamp().alias("updated_at")).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/version={version}")
