"""Gap-based sessions and ordered look-backs that stay parallel under key skew.

A session is a maximal run of a key's elements, sorted by an order column,
in which consecutive elements are at most `gap` apart. The textbook plan
(one window per key, lag, running sum) sends every element of a key to one
task, which fails when one key holds a third of the data.

Here each key's timeline is cut into fixed buckets of the order column. The
per-element work (sort, lag, running max) runs in a window per (key, bucket),
so a hot key spreads over as many tasks as it has buckets. Sessions that
cross a bucket edge are then stitched on a summary with one row per
(key, bucket): whether the bucket's first session continues the previous
bucket's last one, and where the chain it belongs to started. That summary is
tiny next to the data, and joining it back reuses the (key, bucket)
partitioning of the elements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(order: Column, width: int) -> Column:
    """Start of the fixed-width bucket holding `order` (integer arithmetic, no division)."""
    return order - F.pmod(order, F.lit(width))


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    gap: int,
    bucket_width: int,
    out: str = "session_start",
) -> DataFrame:
    """Add `out`: the order value where the element's session starts.

    Elements whose order values differ by at most `gap` chain into one
    session, so two elements further apart still share a session when others
    lie between them. Keys and the order column must be non-null. Choose
    `bucket_width` so the hottest key's elements per bucket fit one task.
    """
    keys = list(keys)
    t = F.col(order_col)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    staged = df.withColumn("_bucket", bucket_of(t, bucket_width)).withColumn("_prev", F.lag(order_col).over(w))
    staged = staged.withColumn("_new", F.col("_prev").isNull() | ((t - F.col("_prev")) > F.lit(gap)))
    staged = staged.withColumn("_local_start", F.max(F.when(F.col("_new"), t)).over(running))

    per_bucket = staged.groupBy(*keys, "_bucket").agg(
        F.min(order_col).alias("_first"),
        F.max(order_col).alias("_last"),
        F.max(F.when(F.col("_new"), t)).alias("_last_start"),
        F.sum(F.col("_new").cast("int")).alias("_sessions"),
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    upto = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("_last").over(wb)
    per_bucket = per_bucket.withColumn(
        "_continues", prev_last.isNotNull() & ((F.col("_first") - prev_last) <= F.lit(gap))
    )
    per_bucket = per_bucket.withColumn(
        "_anchor", F.when((F.col("_sessions") > 1) | ~F.col("_continues"), F.col("_last_start"))
    )
    per_bucket = per_bucket.withColumn("_chain_start", F.last("_anchor", ignorenulls=True).over(upto))
    per_bucket = per_bucket.select(
        *keys,
        "_bucket",
        "_first",
        F.when(F.col("_continues"), F.lag("_chain_start").over(wb)).otherwise(F.col("_first")).alias("_first_root"),
    )

    joined = staged.join(per_bucket, [*keys, "_bucket"], "inner")
    start = F.when(F.col("_local_start") == F.col("_first"), F.col("_first_root")).otherwise(F.col("_local_start"))
    return joined.withColumn(out, start).drop("_bucket", "_prev", "_new", "_local_start", "_first", "_first_root")


def previous_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    bucket_width: int,
    out: str = "previous_max",
) -> DataFrame:
    """Add `out`: the largest `value_col` among the key's elements with a smaller order value.

    Same bucketing as `sessionize`: a running max inside each (key, bucket)
    plus the max of all earlier buckets from a one-row-per-bucket summary.
    Elements with equal order values do not see each other.
    """
    keys = list(keys)
    t = F.col(order_col)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    staged = df.withColumn("_bucket", bucket_of(t, bucket_width)).withColumn("_in_bucket", F.max(value_col).over(w))
    per_bucket = staged.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_bucket_max"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, "_bucket", F.max("_bucket_max").over(wb).alias("_before"))
    joined = staged.join(per_bucket, [*keys, "_bucket"], "inner")
    value = F.greatest(F.col("_in_bucket"), F.col("_before"))
    return joined.withColumn(out, value).drop("_bucket", "_in_bucket", "_before")


def previous_value(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, bucket_width: int, out: str) -> DataFrame:
    """Add `out`: `value_col` of the key's element just before this one, null for its first.

    Order values are distinct within a key, and values are not null. Same
    bucketing as `sessionize`: only a bucket's first element looks into the
    one-row-per-bucket summary.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    staged = df.withColumn("_bucket", bucket_of(F.col(order_col), bucket_width)).withColumn("_inside", F.lag(value_col).over(w))
    per_bucket = staged.groupBy(*keys, "_bucket").agg(F.max_by(value_col, order_col).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = per_bucket.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_before"))
    joined = staged.join(per_bucket, [*keys, "_bucket"], "inner")
    return joined.withColumn(out, F.coalesce("_inside", "_before")).drop("_bucket", "_inside", "_before")


def runs_and_gaps(df: DataFrame, keys: Sequence[str], order_col: str, bucket_width: int) -> DataFrame:
    """Missing integer ranges strictly inside each key's distinct order values.

    Gaps inside a bucket come from a lead within the bucket; gaps across
    bucket edges come from the per-bucket (min, max) summary. Returns keys,
    gap_start, gap_end (inclusive).
    """
    keys = list(keys)
    t = F.col(order_col)
    distinct = df.select(*keys, order_col).distinct().withColumn("_bucket", bucket_of(t, bucket_width))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    inner = (
        distinct.withColumn("_next", F.lead(order_col).over(w))
        .where(F.col("_next") - t > 1)
        .select(*keys, (t + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    per_bucket = distinct.groupBy(*keys, "_bucket").agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    across = (
        per_bucket.withColumn("_prev_hi", F.lag("_hi").over(wb))
        .where(F.col("_lo") - F.col("_prev_hi") > 1)
        .select(*keys, (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across)
