"""Sums over time ranges of any length, from running totals within blocks of time.

A range [start, end) holds what came before its end less what came before its
start. Time is cut into blocks; what came before a moment is the sum of all
earlier blocks and of the earlier amounts of its own block. So a range takes
two lookups however long it is and however many amounts lie in it, and no task
gets more than one key's block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks of 2**20 milliseconds (17 minutes) at most.
LARGEST_BLOCK = 20


def levels_for(span_ms: int) -> int:
    """Binary digits of the longest range, which decide how long a block is."""
    return max(1, span_ms.bit_length())


def _block(moment: str, levels: int) -> Column:
    return F.shiftright(moment, min(levels, LARGEST_BLOCK))


def interval_totals(amounts: DataFrame, keys: Sequence[str], time: str, amount: str, levels: int) -> DataFrame:
    """(`keys`, block, moment, total) of every millisecond that holds an amount; rows with a null time or amount add nothing."""
    known = amounts.where(F.col(time).isNotNull() & F.col(amount).isNotNull())
    moments = known.groupBy(*keys, F.col(time).cast("long").alias("moment")).agg(F.sum(F.col(amount).cast("long")).alias("total"))
    return moments.select(*keys, _block("moment", levels).alias("block"), "moment", "total")


def trailing_sums(points: DataFrame, totals: DataFrame, keys: Sequence[str], now: str, spans_ms: Mapping[str, int], levels: int) -> DataFrame:
    """`points` with a column for each span: the total of their keys' amounts in [now - span, now), 0 if there are none.

    `keys` and `now` (epoch milliseconds) identify a point and are not null.
    """
    now_ms = F.col(now).cast("long")
    edges = F.array(*[F.struct(F.lit(name).alias("span"), (now_ms - F.lit(ms)).alias("moment")) for name, ms in {"": 0, **spans_ms}.items()])
    asked = points.select(*keys, now).distinct().select(*keys, now, F.inline(edges)).withColumn("block", _block("moment", levels))
    rows = asked.unionByName(totals, allowMissingColumns=True)
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, "block").agg(F.sum("total").alias("all")).select(*keys, "block", F.sum("all").over(earlier).alias("blocks_before"))
    within = Window.partitionBy(*keys, "block").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    lookups = rows.withColumn("block_before", F.sum("total").over(within)).where("span IS NOT NULL")
    # Merged, as the lookups lie sorted by block already and their number is hard to foresee.
    before = lookups.join(blocks.hint("merge"), [*keys, "block"]).withColumn("before", F.coalesce("blocks_before", F.lit(0)) + F.coalesce("block_before", F.lit(0)))
    at = lambda name: F.sum(F.when(F.col("span") == name, F.col("before")))
    found = before.groupBy(*keys, now).agg(*[(at("") - at(name)).alias(name) for name in spans_ms])
    return points.join(found.hint("merge"), [*keys, now], "left").select(*points.columns, *[F.coalesce(name, F.lit(0)).alias(name) for name in spans_ms])
