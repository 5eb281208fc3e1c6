"""Number the rows of a large table in order, without gaps and without sorting them in one task.

Rows are dealt to range partitions, sorted there and written, one file per
partition. A row's number is then its place in its file plus the rows of all
files before it, which takes a table of one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_in_order(rows: DataFrame, order: Sequence[str], path: str, once: bool = False) -> None:
    """Write rows sorted by `order` over all files; with `once`, rows that agree in all of `order` are written once."""
    dealt = rows.repartitionByRange(*order)
    # Equal rows are in one partition already, so dropping them needs no further shuffle.
    dealt = dealt.dropDuplicates(list(order)) if once else dealt
    dealt.sortWithinPartitions(*order).write.parquet(path)


def file_bases(spark: SparkSession, path: str, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(file, `by`, base): what to add to a row's place in its file to get its number, from 0, within `by`."""
    rows = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"), *by, F.struct(*order).alias("key"))
    runs = rows.groupBy("file", *by).agg(F.min("place").alias("first"), F.count("*").alias("held"), F.min("key").alias("key"))
    # One row per file (and value of `by`), so this window is short.
    before = Window.partitionBy(*by).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("file", *by, (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("base"))


def numbered(spark: SparkSession, path: str | list[str], schema: StructType | str, bases: DataFrame, by: Sequence[str] = (), number: str = "number") -> DataFrame:
    """The written rows with their number, from 0, within `by`."""
    paths = [path] if isinstance(path, str) else path
    written = spark.read.schema(schema).parquet(*paths)
    rows = written.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    return rows.join(bases, ["file", *by]).select(*written.columns, (F.col("place") + F.col("base")).alias(number))
