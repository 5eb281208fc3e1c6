"""The message log as a table or a stream, and queue read positions.

A queue hands out messages with rising offsets per (topic, queue_id). The log
table keeps every delivery, so a replayed delivery appears as an exact copy of
an earlier row. Read positions are small per-queue tables (one row per queue),
never per message.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.schemas import LOG_SCHEMA
from changeloom.session import path_status


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_log(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read the message log with its fixed schema, as a batch or a stream.

    The schema is never inferred, so a stream and a batch read see the same
    columns. A stream over a single Parquet file reads its folder with a
    file-name filter, since file sources watch folders.

    A batch log is read in the splits it is stored in. Where those are few and
    large (one big row group, say), `partitions` or the session setting
    `spark.changeloom.logPartitions` spreads the rows first, so that parsing
    their JSON bodies uses more tasks.
    """
    if not streaming:
        log = spark.read.schema(LOG_SCHEMA).parquet(path)
        partitions = partitions or int(spark.conf.get("spark.changeloom.logPartitions", "0"))
        return log.repartition(partitions) if partitions else log
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    status = path_status(spark, path)
    if status is None:
        raise FileNotFoundError(path)
    return status.isFile()


def topic_scan(log: DataFrame, topic: str) -> DataFrame:
    """All rows of one topic (every queue), unchanged, replays included.

    The predicate reaches the Parquet scan as a pushed filter, so row groups
    of other topics are skipped; a log partitioned by topic prunes folders.
    """
    if not topic:
        raise ValueError("a topic is required")
    return log.where(F.col("topic") == F.lit(topic))


def tag_expression(expr: str | None) -> list[str] | None:
    """Split a tag expression: '*' (or nothing) means every tag, 'a || b' either tag."""
    if expr is None or expr.strip() in ("", "*"):
        return None
    return [t.strip() for t in expr.split("||") if t.strip()]


def tag_filter(log: DataFrame, expr: str | None = "*") -> DataFrame:
    """Keep messages whose tag matches a tag expression ('*' keeps all)."""
    tags = tag_expression(expr)
    if tags is None:
        return log
    return log.where(F.col("tag").isin(tags))


def start_positions(log: DataFrame, at: Column | str | None = None) -> DataFrame:
    """Per queue: earliest offset, latest (largest + 1) and first offset born at or after `at`.

    One aggregation over (topic, queue_id) with partial aggregation before the
    shuffle; replays change nothing because min/max ignore copies. A queue with
    nothing born at or after `at` starts at its latest position.
    """
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    aggs = [
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("latest_offset"),
    ]
    if at_col is not None:
        aggs.append(F.min(F.when(F.col("born_ts") >= at_col, F.col("offset"))).alias("_ts_offset"))
    out = log.groupBy("topic", "queue_id").agg(*aggs)
    if at_col is not None:
        out = out.withColumn(
            "timestamp_offset", F.coalesce(F.col("_ts_offset"), F.col("latest_offset"))
        ).drop("_ts_offset")
    return out


def incremental_scan(log: DataFrame, offsets: DataFrame, consumer_group: str) -> DataFrame:
    """Log rows at or after a consumer group's stored next offset, per queue.

    A queue without a stored position starts at its latest position and so
    yields nothing; that is exactly an inner join on the stored positions. The
    positions table has one row per queue, so it is small; Spark broadcasts it
    when its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    start = offsets.where(F.col("consumer_group") == F.lit(consumer_group)).select(
        "topic", "queue_id", F.col("next_offset").alias("_start")
    )
    return (
        log.join(start, ["topic", "queue_id"], "inner")
        .where(F.col("offset") >= F.col("_start"))
        .select(*log.columns)
    )


def next_offsets(log: DataFrame, offsets: DataFrame, consumer_group: str) -> DataFrame:
    """The positions to store after `incremental_scan` of the same log: one row per queue.

    A queue that was read moves to its largest offset + 1; one without newer
    rows keeps its position; one without a position gets the latest, from
    which the next scan starts.
    """
    stored = offsets.where(F.col("consumer_group") == F.lit(consumer_group)).select("topic", "queue_id", "next_offset")
    latest = log.groupBy("topic", "queue_id").agg((F.max("offset") + 1).alias("_latest"))
    return latest.join(stored, ["topic", "queue_id"], "full").select(
        F.lit(consumer_group).alias("consumer_group"), "topic", "queue_id",
        F.greatest("next_offset", "_latest").alias("next_offset"), F.current_timestamp().alias("updated_at"),
    )
