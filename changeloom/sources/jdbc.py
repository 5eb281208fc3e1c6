"""Read a table from a warehouse database over JDBC, in parallel id ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_range_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    where: str | None = None,
    partition_column: str = "id",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read `table` split into `num_partitions` ranges of `partition_column`.

    The bounds come from one small MIN/MAX query, so each task reads one
    slice; `where` is pushed into every slice's query, so filtering happens
    in the database.
    """
    props = dict(properties or {})
    source = f"(SELECT * FROM {table} WHERE {where}) filtered" if where else table
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, **props)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}")
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return spark.read.format("jdbc").options(url=url, dbtable=source, **props).load()
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=source, **props)
        .option("partitionColumn", partition_column)
        .option("lowerBound", int(bounds[0]))
        .option("upperBound", int(bounds[1]) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )


def read_pick_orders(
    spark: SparkSession, url: str, since_ms: int, table: str = "dwd_wms_pick_order", num_partitions: int = 8, properties: dict | None = None
) -> DataFrame:
    """Pick orders generated at or after `since_ms`, read in parallel id ranges."""
    df = read_range_partitioned(
        spark, url, table, where=f"generate_time >= {int(since_ms)}", num_partitions=num_partitions, properties=properties
    )
    cols = {c.lower(): c for c in df.columns}
    return df.select(cols["id"], cols["plan_amount"], cols["generate_time"]).distinct().toDF("id", "plan_amount", "generate_time")
