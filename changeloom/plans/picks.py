"""Pick-order reports: calendar keys of generation times, hourly amounts, report lines.

The pick-order table is read as exported from the warehouse database (exact
repeats of a row appear once here). Time keys are computed in a given zone,
or in each pick order's warehouse zone, independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions import times
from changeloom.functions.text import time_amount_line
from changeloom.sources.log import read_table

ZONE = "Asia/Shanghai"


def _picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pick_orders").distinct()


def calendar_parts(spark: SparkSession, tables_dir: str, zone: str = ZONE) -> DataFrame:
    """Full year, month 1-12, day and hour of each pick order's generation time in `zone`."""
    return _picks(spark, tables_dir).select("id", *times.calendar_parts("generate_time", zone))


def calendar_parts_legacy(spark: SparkSession, tables_dir: str, zone: str = ZONE) -> DataFrame:
    """Calendar parts with the old zero-based month."""
    return _picks(spark, tables_dir).select("id", *times.calendar_parts("generate_time", zone, zero_based_month=True))


def hour_key(spark: SparkSession, tables_dir: str, zone: str = ZONE) -> DataFrame:
    """yyyyMMddHH of each pick order's generation time in `zone`."""
    return _picks(spark, tables_dir).select("id", times.hour_key("generate_time", zone).alias("hour_key"))


def day_key(spark: SparkSession, tables_dir: str, zone: str = ZONE) -> DataFrame:
    """yyyyMMdd of each pick order's generation time in `zone`."""
    return _picks(spark, tables_dir).select("id", times.day_key("generate_time", zone).alias("day_key"))


def next_day_start(spark: SparkSession, tables_dir: str, zone: str = ZONE) -> DataFrame:
    """Epoch ms of the local midnight after each pick order's generation day in `zone`."""
    return _picks(spark, tables_dir).select("id", times.next_day_start("generate_time", zone).alias("next_day_start_ms"))


def _with_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = read_table(spark, tables_dir, "warehouses").select("warehouse_id", "time_zone")
    picks = _picks(spark, tables_dir).select("id", "warehouse_id", "generate_time")
    return picks.join(zones, "warehouse_id", "left").withColumn(
        "zone", F.coalesce(F.col("time_zone"), F.lit("UTC"))
    )


def summary_time_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary key of each pick order: its epoch hour read in its warehouse's zone."""
    df = _with_zone(spark, tables_dir)
    hour_ms = times.floor_ms("generate_time", times.HOUR_MS)
    return df.select("id", *times.calendar_key(hour_ms, F.col("zone")))


def summary_time_key_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary key as old date getters gave it: years since 1900, month 0-11, weekday."""
    df = _with_zone(spark, tables_dir)
    hour_ms = times.floor_ms("generate_time", times.HOUR_MS)
    return df.select("id", *times.calendar_key(hour_ms, F.col("zone"), legacy=True))


def format_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'time:<UTC time>,amount:<n>' per pick order."""
    df = _picks(spark, tables_dir)
    return df.select("id", time_amount_line(F.col("generate_time"), F.col("plan_amount")).alias("line"))


def pick_amount_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick orders and planned pieces per warehouse and UTC hour of generation."""
    df = _picks(spark, tables_dir).where(F.col("generate_time").isNotNull())
    hour = times.instant(times.floor_ms("generate_time", times.HOUR_MS))
    return df.groupBy("warehouse_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pick_orders"),
        F.sum(F.coalesce(F.col("plan_amount").cast("bigint"), F.lit(0))).alias("plan_amount"),
    )


def generated_since(picks: DataFrame, since_ms: int) -> DataFrame:
    """Pick orders generated at or after `since_ms`; null times are excluded."""
    return picks.where(F.col("generate_time") >= F.lit(since_ms)).select("id", "plan_amount", "generate_time").distinct()


def jdbc_scan(spark: SparkSession, tables_dir: str, since_ms: int = 1_773_014_400_000) -> DataFrame:
    """Pick orders generated since `since_ms`, from the exported pick-order table.

    Against a live database use `sources.jdbc.read_pick_orders`, which reads
    in parallel id ranges and pushes the time filter into the query.
    """
    return generated_since(read_table(spark, tables_dir, "pick_orders"), since_ms)
