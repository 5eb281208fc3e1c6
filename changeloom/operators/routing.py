"""Give outgoing records a topic and tag, and publish them to a message log.

A published record is (topic, tag, key, value). Offsets and born times are
assigned by the transport, so they are not part of a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.codec import empty_if_null_bytes

RECORD_COLUMNS = ["topic", "tag", "key", "value"]


def route_fixed(df: DataFrame, topic: str, tag: str = "") -> DataFrame:
    """Every record gets one fixed topic and tag; key null becomes empty bytes."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(tag).alias("tag"),
        empty_if_null_bytes("key").alias("key"),
        "value",
    )


def _field_or_default(df: DataFrame, field: str | None, default: str) -> Column:
    if field is None or field not in df.columns:
        return F.lit(default)
    return F.coalesce(F.col(field).cast("string"), F.lit(default))


def route_by_field(
    df: DataFrame,
    topic_field: str | None,
    default_topic: str,
    tag_field: str | None = None,
    default_tag: str = "",
) -> DataFrame:
    """Topic and tag from the record's own fields; absent or null fields take the default.

    An empty string is a value, so it is kept rather than replaced.
    """
    return df.select(
        _field_or_default(df, topic_field, default_topic).alias("topic"),
        _field_or_default(df, tag_field, default_tag).alias("tag"),
        empty_if_null_bytes("key").alias("key"),
        "value",
    )


def publishable(records: DataFrame) -> DataFrame:
    """Records ready to send: tag null becomes '', key null becomes empty bytes.

    A null topic or body fails the job instead of being skipped, so a bad
    record can never vanish silently.
    """
    topic = F.when(F.col("topic").isNull(), F.raise_error(F.lit("record without a topic"))).otherwise(F.col("topic"))
    value = F.when(F.col("value").isNull(), F.raise_error(F.lit("record without a body"))).otherwise(F.col("value"))
    return records.select(
        topic.alias("topic"),
        F.coalesce(F.col("tag"), F.lit("")).alias("tag"),
        empty_if_null_bytes("key").alias("key"),
        value.alias("value"),
    )


def publish(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write records to a Parquet message log partitioned by topic."""
    publishable(records).write.mode(mode).partitionBy("topic").parquet(path)
