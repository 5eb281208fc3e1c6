"""Write tokenised text as binary shards in a pseudo-random training order.

Documents are tokenised and packed into sequences of fixed length. A keyed
Feistel permutation of the sequence numbers gives every sequence its slot in
the training order, without sorting by random numbers and without a table of
the order: any slot can be computed again from the key. Shards hold a fixed
number of slots each and every record has the same length, so a training run
reads them front to back and resumes at any slot by seeking.

A record is `sequence_tokens` little-endian 16-bit token ids and a newline.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from pyspark.sql.window import Window

from changeloom.llm.tables import stage
from changeloom.session import shared_work_dir

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
END_OF_TEXT = 50256
ROUNDS = 6
# How the byte-pair vocabulary expects text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of blanks, as the pattern's \s has them, that are too long for its look-ahead; the last blank belongs to what follows.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=4)
def encoding(vocabulary: bytes, pattern: str = SPLIT_PATTERN):
    """The tokenizer of a rank file's content; one per Python worker."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("shards", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, vocabulary: bytes) -> list[int]:
    """Token ids of a text of any length. Very long runs of blanks are merged by themselves, which gives the same ids."""
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding(vocabulary).encode_ordinary(text[at : run.start()])
        ids += encoding(vocabulary, r"(?s).+").encode_ordinary(text[run.start() : end])
        at = end
    return ids + encoding(vocabulary).encode_ordinary(text[at:])


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Bijection of range(size): a Feistel network over the next even power of two, walked until it lands inside."""
    half = max(1, math.ceil(math.log2(max(size, 2)) / 2))
    mask = np.uint64((1 << half) - 1)
    shift = np.uint64(half)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64((key + r * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        return (left << shift) | right

    found = once(numbers.astype(np.uint64))
    while (outside := found >= size).any():
        found[outside] = once(found[outside])
    return found.astype(np.int64)


def slot_of(number: Column, size: int, key: int) -> Column:
    """Column form of `permute`."""

    @F.arrow_udf("long")
    def compute(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), size, key))

    return compute(number)


def deflated(data: Column) -> Column:
    """Binary column compressed; token ids carry little information for their size."""

    @F.arrow_udf("binary")
    def compute(values: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
        return pa.array((pack(v.as_py()) for v in values), pa.binary())

    return compute(data)


def inflated(data: Column) -> Column:
    """Reverse of `deflated`."""

    @F.arrow_udf("binary")
    def compute(values: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        return pa.array((unpack(v.as_py()) for v in values), pa.binary())

    return compute(data)


def pack_sequences(docs: DataFrame, row_id: str, text: str, vocabulary: bytes, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts and pack them, each followed by an end-of-text id, into full sequences.

    Returns (part, place, docs, checksum, tokens): the task that packed it,
    its place there, the ids of the documents in it, the CRC-32 and the ids'
    bytes. Only the last sequence of a part is padded, with end-of-text ids.
    A null or empty text adds just its end-of-text id.
    """
    ids = ArrayType(docs.schema[row_id].dataType)
    schema = StructType([*StructType.fromDDL("part int, place long").fields, StructField("docs", ids), *StructType.fromDDL("checksum long, tokens binary").fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rest, owners, held_ends, place = np.empty(0, "<u2"), [], np.empty(0, np.int64), 0

        def emit(tokens: np.ndarray, ends: list[int], names: list) -> pa.RecordBatch:
            nonlocal place
            records = tokens.reshape(-1, sequence_tokens)
            first = np.searchsorted(ends, np.arange(len(records)) * sequence_tokens, side="right")
            last = np.searchsorted(ends, np.arange(1, len(records) + 1) * sequence_tokens - 1, side="right")
            raw = [r.tobytes() for r in records]
            place += len(records)
            return pa.RecordBatch.from_arrays([
                pa.array([part] * len(raw), pa.int32()), pa.array(range(place - len(raw), place), pa.int64()),
                pa.array([names[a : b + 1] for a, b in zip(first, last)], pa.list_(kind)), pa.array(map(zlib.crc32, raw), pa.int64()), pa.array(raw, pa.binary()),
            ], ["part", "place", "docs", "checksum", "tokens"])

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, len(batch), 256):
                names = owners + batch.column(0).slice(at, 256).to_pylist()
                pieces = [np.array(encode(t or "", vocabulary) + [END_OF_TEXT], "<u2") for t in batch.column(1).slice(at, 256).to_pylist()]
                ends = np.concatenate((held_ends, len(rest) + np.cumsum([len(p) for p in pieces])))
                tokens = np.concatenate([rest, *pieces])
                full = len(tokens) // sequence_tokens * sequence_tokens
                if full:
                    yield emit(tokens[:full], ends, names)
                open_from = int(np.searchsorted(ends, full, side="right"))
                rest, owners, held_ends = tokens[full:], names[open_from:], ends[open_from:] - full
        if len(rest):
            padded = np.full(sequence_tokens, END_OF_TEXT, "<u2")
            padded[: len(rest)] = rest
            yield emit(padded, np.append(held_ends[:-1], sequence_tokens), owners)

    return docs.select(row_id, text).mapInArrow(pack, schema)


def write_training_order(docs: DataFrame, row_id: str, vocabulary: bytes, path: str, key: int, text: str = "text", sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write `docs` as shards under `path` (folders shard=0, shard=1, ...) and return their manifest.

    The manifest has a row per sequence: slot, shard, byte_offset in the
    shard's file, docs (ids in order) and checksum. The packed sequences are
    staged first, so their numbering holds even if tasks are run again. An
    empty table writes no shard and gives an empty manifest.
    """
    packed = stage(pack_sequences(docs, row_id, text, vocabulary, sequence_tokens), "sequences", level=6)
    parts = packed.groupBy("part").agg(F.count("*").alias("held"))
    before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    size = packed.count()
    slot = slot_of(F.col("before") + F.col("place"), size, key)
    # One short row per task of the packing job, so its size is bounded by what the scheduler holds anyway.
    ordered = packed.join(F.broadcast(before), "part").withColumn("slot", slot).withColumn("shard", F.floor(F.col("slot") / shard_sequences))
    shards = max(1, -(-size // shard_sequences))
    records = ordered.select("shard", "slot", deflated(F.col("tokens")).alias("tokens"))
    (
        records.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").select("shard", inflated(F.col("tokens")).cast("string"))
        .write.partitionBy("shard").text(path, lineSep="\n")
    )
    offset = F.pmod("slot", F.lit(shard_sequences)) * (2 * sequence_tokens + 1)
    return ordered.select("slot", "shard", offset.alias("byte_offset"), "docs", "checksum")


def read_shard(file: str, start: int = 0, sequence_tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Sequences of one shard file from its record `start` on, mapped from disk: shape (record, token)."""
    record = np.dtype([("tokens", "<u2", sequence_tokens), ("end", "u1")])
    return np.memmap(file, record, "r", offset=start * record.itemsize)["tokens"]


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a byte-pair rank file; by default byte_bpe_multi_50k.tiktoken in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def document_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as training shards into the shared folder; returns the manifest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return write_training_order(docs, "doc_id", read_vocabulary(), shared_work_dir(spark, "shards"), key=20_260_302)
