"""Shuffle a table that fits no memory into shards of equal row counts, in two passes.

The first pass scatters the records over buckets by a seeded hash, so that
each bucket is a uniform sample small enough for one task's memory. The second
pass shuffles every bucket by itself with a Fisher-Yates shuffle and writes
it. Buckets laid end to end are a uniform shuffle of the whole table; shards
are equal stretches of that order, whatever the buckets' sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from changeloom.llm.tables import with_row_id
from changeloom.session import shared_work_dir

BUCKET_BYTES = 64 << 20
# So that small tables are shuffled by many tasks, too.
BUCKETS_PER_SHARD = 8


def place_of(position: np.ndarray, rows: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and slot of positions among `rows`; the first shards hold one row more where the rows don't divide."""
    each, longer = divmod(rows, shards)
    turn = longer * (each + 1)
    shard = np.where(position < turn, position // (each + 1), longer + (position - turn) // max(each, 1))
    return shard, position - shard * each - np.minimum(shard, longer)


def write_shuffled(records: DataFrame, row_id: str, path: str, text: str = "text", shards: int = 24, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows in random order under `path`, in folders shard=0, shard=1, ...

    A shard's rows have a slot, from 0 without gaps, and the whole input row
    in the struct `record`. Row counts of any two shards differ by one at
    most. Repeated rows, and rows whose id or text is null, are records like
    any other. The same table and seed give the same order. An empty table
    writes no shard. `bucket_bytes` bounds the text that a task holds at once,
    unless a single text is longer.
    """
    keyed, name = with_row_id(records, row_id)
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 8
    rows, held = keyed.agg(F.count("*"), F.sum(size)).first()
    buckets = max(BUCKETS_PER_SHARD * shards, -(-(held or 0) // bucket_bytes))
    draw = F.xxhash64(F.lit(seed), F.col(f"{name}.key"), F.col(f"{name}.file"), F.col(f"{name}.place"))
    drawn = keyed.select(draw.alias("draw"), F.struct(f"{name}.file", f"{name}.place").alias("origin"), F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record"))
    scattered = drawn.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    # One short row per bucket.
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("held"))
    starts = counts.select("bucket", (F.sum("held").over(Window.orderBy("bucket")) - F.col("held")).alias("start"))

    def shuffle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.take(pc.sort_indices(bucket.select(["draw", "file", "place"]), [(c, "ascending") for c in ("draw", "file", "place")]))
        start, number = bucket["start"][0].as_py(), bucket["bucket"][0].as_py()
        order = np.arange(len(bucket))
        np.random.default_rng([seed, number]).shuffle(order)
        shard, slot = place_of(start + np.arange(len(bucket)), rows, shards)
        return pa.table({"shard": pa.array(shard, pa.int32()), "slot": pa.array(slot, pa.int64()), "record": bucket["record"].take(pa.array(order))})

    schema = StructType.fromDDL("shard int, slot long").add("record", scattered.schema["record"].dataType)
    placed = scattered.join(starts, "bucket").select("bucket", "start", "draw", "origin.*", "record").groupBy("bucket").applyInArrow(shuffle, schema)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)


def read_shuffled(spark: SparkSession, path: str, record: StructType) -> DataFrame:
    """(shard, slot, record) of shards written by `write_shuffled`."""
    return spark.read.schema(StructType.fromDDL("slot long").add("record", record).add("shard", "integer")).parquet(path).select("shard", "slot", "record")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards in the shared folder; returns each one's place, size and checksum.

    The size counts the text's bytes and 8 more. Shards hold equally many rows (law `rows`), so a
    document's shard changes with their number and no shard is named for one more.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = shared_work_dir(spark, "shuffled")
    write_shuffled(docs, "doc_id", path)
    text = F.coalesce("record.text", F.lit(""))
    return read_shuffled(spark, path, docs.schema).select(
        "record.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
