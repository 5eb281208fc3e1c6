"""Sums over a trailing time range, evaluated at many points, without a range join.

Each evaluation point `now` asks for the sum of amounts with time in
[now - span, now) (or from now - span onward). A bare range predicate would
plan a nested-loop join. Instead:

* amounts are totalled per second, and per hour;
* every point contributes two lookups, at now - span and at now, and lookups
  and per-second totals are merged in one window per hour, ordered by time,
  whose running sum gives "amount earlier in this hour" at each lookup;
* the range sum is then hour total(start hour) - before(start) + before(end).

Every window partition holds one hour of seconds and lookups, so the work
stays parallel however long the log runs; the open-ended form adds later
hours from a suffix sum over the (tiny) table of hour totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeloom.functions import times

SECOND_MS = 1000
HOUR_S = 3600


def _hour(sec):
    return sec - F.pmod(sec, F.lit(HOUR_S))


def trailing_sums(points: DataFrame, amounts: DataFrame, span_s: int = HOUR_S, bounded: bool = True) -> DataFrame:
    """For each distinct `now_s` (epoch seconds) in points: the trailing sum of `amount`.

    `amounts` has `t_ms` (epoch ms) and `amount`; rows with a null in either
    are ignored. The span must be a whole hour so each range meets at most
    two hour partitions. Returns now_s and amount (0 when nothing matches).
    """
    if span_s != HOUR_S:
        raise ValueError("span must be one hour")
    per_second = (
        amounts.where(F.col("t_ms").isNotNull() & F.col("amount").isNotNull())
        .groupBy(F.floor(F.col("t_ms") / SECOND_MS).cast("bigint").alias("s"))
        .agg(F.sum(F.col("amount").cast("bigint")).alias("v"))
    )
    ends = points.select("now_s").distinct()
    lookups = ends.select("now_s", (F.col("now_s") - span_s).alias("s"), F.lit("start").alias("kind")).unionByName(
        ends.select("now_s", F.col("now_s").alias("s"), F.lit("end").alias("kind"))
    )
    merged = lookups.select("s", "now_s", "kind", F.lit(0).cast("bigint").alias("v"), F.lit(0).alias("rank")).unionByName(
        per_second.select("s", F.lit(None).cast("bigint").alias("now_s"), F.lit("data").alias("kind"), "v", F.lit(1).alias("rank"))
    )
    w = Window.partitionBy(_hour(F.col("s"))).orderBy("s", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = merged.withColumn("before", F.sum("v").over(w)).where(F.col("kind") != "data")
    hour_totals = per_second.groupBy(_hour(F.col("s")).alias("h")).agg(F.sum("v").alias("total"))

    pivot = before.groupBy("now_s").agg(
        F.max(F.when(F.col("kind") == "start", F.col("before"))).alias("before_start"),
        F.max(F.when(F.col("kind") == "end", F.col("before"))).alias("before_end"),
    )
    start_hour = _hour(F.col("now_s") - span_s)
    if bounded:
        totals = hour_totals
    else:
        # Every start hour needs a row, with or without amounts of its own.
        asked = ends.select(_hour(F.col("now_s") - span_s).alias("h"), F.lit(0).cast("bigint").alias("total"))
        hours = hour_totals.unionByName(asked).groupBy("h").agg(F.sum("total").alias("total"))
        later = Window.orderBy(F.col("h").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        totals = hours.select("h", F.sum("total").over(later).alias("total"))
    joined = pivot.join(totals, start_hour == F.col("h"), "left")
    total = F.coalesce(F.col("total"), F.lit(0))
    if bounded:
        amount = total - F.col("before_start") + F.col("before_end")
    else:
        amount = total - F.col("before_start")
    return joined.select("now_s", amount.cast("bigint").alias("amount"))


def trailing_window_sums(fired: DataFrame, picks: DataFrame, bounded: bool = True) -> DataFrame:
    """Attach to each fired window the pick amount generated in the hour before its end."""
    points = fired.select((times.epoch_ms("window_end") / SECOND_MS).cast("bigint").alias("now_s"))
    amounts = picks.select(F.col("generate_time").alias("t_ms"), F.col("plan_amount").alias("amount"))
    sums = trailing_sums(points, amounts, bounded=bounded)
    keyed = fired.withColumn("now_s", (times.epoch_ms("window_end") / SECOND_MS).cast("bigint"))
    return keyed.join(sums, "now_s", "left").select(
        *[c for c in fired.columns], F.coalesce(F.col("amount"), F.lit(0)).alias("amount")
    )
