"""Near-duplicate groups of texts by SimHash fingerprints a few bits apart.

Candidates are found by embedding: each fingerprint is mapped to the number
of set bits in each of its 2-bit segments. One differing bit changes one count
by one, so the Manhattan distance of two embeddings never exceeds the number
of differing bits. The counts are split into two halves; for a total distance
of up to 3 at least one half is at most 1 apart, so a join on grid cells
(one half's counts, and the cells one step away) finds every close pair, and
the exact bit distance decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.components import connected_components
from changeloom.llm.tables import stage, with_row_id

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set if it is set in over half of the shingles' hashes. A text
    shorter than a shingle hashes as a whole; one without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle_words: int = 3) -> Column:
    """Column form of `fingerprint`."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return compute(text)


def _cells(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Grid cells of each fingerprint: its own (two, one per half), and those one step up."""
    bits = F.posexplode(F.array(F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("print", 32)))
    counts = F.col("bits") - F.shiftright("bits", 1).bitwiseAND(F.lit(0x55555555))
    halves = prints.select("print", bits.alias("half", "bits")).select("print", "half", counts.alias("cell"))
    steps = F.expr("filter(transform(sequence(0, 30, 2), s -> if((shiftright(cell, s) & 3) < 2, cell + shiftleft(1L, s), -1L)), c -> c >= 0)")
    return halves, halves.select("print", "half", F.explode(F.concat(F.array("cell"), steps)).alias("reached"), "cell")


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of different fingerprints at most `max_bits` (3 or fewer) bits apart.

    `prints` holds distinct fingerprints in column `print`. The join checks
    the bit distance itself, so only true pairs leave it.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds distances up to 3 bits")
    own, probes = _cells(prints)
    a, b = probes.alias("a"), own.alias("b")
    near = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_bits
    once = (F.col("a.reached") != F.col("a.cell")) | (F.col("a.print") < F.col("b.print"))
    met = (F.col("a.half") == F.col("b.half")) & (F.col("a.reached") == F.col("b.cell"))
    return a.join(b, met & near & once).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_groups(docs: DataFrame, row_id: str, text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group of every row: (`row_id`, print, component_id).

    component_id is the smallest `row_id` reachable over links of at most
    `max_bits` differing bits, the row itself included. Equal fingerprints are
    counted once in the search, however many rows share them. A null or empty
    text has fingerprint 0 and links like any other; a null `row_id` never
    names a group that has another. An empty table gives an empty result.
    """
    found = stage(docs.select(row_id, fingerprint_of(F.col(text), shingle_words).alias("print")), "fingerprints")
    classes = stage(found.groupBy("print").agg(F.min(row_id).alias("first")), "fingerprint-classes")
    roots = connected_components(close_pairs(classes.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(rooted.join(names, "root").select("print", "component_id"), "print").select(row_id, "print", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """`docs` with one row of each near-duplicate group: the one with the smallest `key`, nulls last."""
    rows, row = with_row_id(docs, key)
    groups = near_groups(rows, row, text, shingle_words, max_bits)
    extra = groups.where(F.col(row) != F.col("component_id")).select(row)
    return rows.join(extra, row, "left_anti").select(*docs.columns)


def document_near_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (hex) and component_id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    groups = near_groups(docs, "doc_id")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
