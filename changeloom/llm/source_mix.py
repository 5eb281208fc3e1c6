"""Mix documents so that each source contributes its target share of words.

A source whose target is r times its size needs every document r times on
average: the whole part of r in any case, and once more with the fractional
part as probability. Which documents get the extra copy is decided by the cube
method: the probabilities are moved along directions that leave both the
number of documents and the number of words unchanged until they reach 0 or 1,
so the sample hits both totals. Blocks of documents are settled side by side;
a few undecided ones of each block meet in the next pass, and for the last few
of a source the choice that comes nearest to both totals is taken. Where that
is still off, because one document holds much of its source, one document is
taken in part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeloom.llm.tables import free_name, stage, with_row_id

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
BLOCK_ROWS = 4096
LANDING_ROWS = 12
# A source further from its target than this share takes one document in part.
TOLERANCE = 0.01
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]*"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than spaces, tabs and line breaks; 0 for null."""
    # Words shrink to a letter each, which takes far less memory than a list of them.
    shrunk = F.regexp_replace(text, f"{BLANKS}{WORD}{BLANKS}", "w")
    return F.when(text.rlike(WORD), F.char_length(shrunk)).otherwise(0).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source from (source, source_size): adds a column `target`.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again, and
    share the sum of all sizes by weight. No target exceeds MAX_REPEATS times
    its source's size; what that leaves over is shared again by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = stage(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))), "source-sizes")
    most = F.col("source_size") * MAX_REPEATS
    total, weights = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / (weights or 1)
    while True:
        full = most <= F.col("weight") * level
        taken, open_weight = weighed.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (taken or 0)) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            return weighed.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * level).alias("target"))
        level = raised


def settle(chances: np.ndarray, sizes: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their sum weighted by `sizes`.

    The last LANDING_ROWS rows and up to two others stay undecided. With
    `land` those are settled too, by the choice among all their combinations
    that changes the two sums least.
    """
    rng = np.random.default_rng(seed)
    p, s = chances.tolist(), sizes.tolist()
    active: list[int] = []
    for i in range(max(0, len(p) - LANDING_ROWS)):
        if 0 < p[i] < 1:
            active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (s[k] for k in active)
        direction = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        up = min((1 - p[k]) / d if d > 0 else -p[k] / d for k, d in zip(active, direction) if d)
        down = min(p[k] / d if d > 0 else (p[k] - 1) / d for k, d in zip(active, direction) if d)
        step = up if rng.random() * (up + down) < down else -down
        for k, d in zip(active, direction):
            value = p[k] + step * d
            p[k] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        active = [k for k in active if 0 < p[k] < 1]
    settled = np.array(p)
    left = np.flatnonzero((settled > 0) & (settled < 1))
    if land and len(left):
        choices = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
        words = np.abs((choices - settled[left]) @ sizes[left]) / sizes[left].mean()
        count = np.abs((choices - settled[left]).sum(axis=1))
        settled[left] = choices[np.argmin(words + 0.01 * count)]
    return settled


def _settle_blocks(pending: DataFrame, land: bool) -> DataFrame:
    def block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("mark", "ascending"), ("size", "ascending")])
        seed = int(np.bitwise_xor.reduce(rows["mark"].to_numpy()) & 0x7FFFFFFF)
        settled = settle(rows["chance"].to_numpy(), rows["size"].to_numpy(), seed, land)
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(settled))

    return pending.groupBy("source", "block").applyInArrow(block, pending.schema)


def balanced_copies(rows: DataFrame) -> DataFrame:
    """Settle `chance` to 0 or 1 for rows of (source, size, mark, chance, ...), balanced within each source.

    `mark` is a hash that fixes the order of the rows, so re-runs agree.
    """
    done, pending = None, rows.withColumn("block", F.lit(0).cast("long"))
    while True:
        counts = pending.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        last = (counts.agg(F.max("blocks")).first()[0] or 0) <= 1
        if not last:
            spread = pending.join(counts.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from")))
            pending = spread.withColumn("block", F.pmod(F.xxhash64("mark"), F.col("blocks"))).select(*pending.columns)
        settled = stage(_settle_blocks(pending, last), "mix-pass")
        decided = settled.where("chance IN (0, 1)")
        done = decided if done is None else done.union(decided)
        if last:
            return done.drop("block")
        pending = settled.where("chance NOT IN (0, 1)").withColumn("block", F.lit(0).cast("long"))


def with_part(sampled: DataFrame) -> DataFrame:
    """Words taken of every row as `taken`: whole copies, except for one row of a source that would miss its target.

    A source that is short takes more of the row with the most words left, and
    one that is over takes less of the row that gives most.
    """
    words = F.col("size") * F.col("copies")
    sources = sampled.groupBy("source").agg(
        (F.round(F.first("target")) - F.sum(words)).cast("long").alias("missing"), F.first("target").alias("wanted"),
        F.max(F.struct((F.col("size") * MAX_REPEATS - words).alias("words"), "mark", "row")).alias("roomy"), F.max(F.struct(words.alias("words"), "mark", "row")).alias("full"),
    )
    off = sources.where(F.abs("missing") > F.greatest(TOLERANCE * F.col("wanted"), F.lit(1.0)))
    changes = off.select(
        F.when(F.col("missing") > 0, F.col("roomy.row")).otherwise(F.col("full.row")).alias("at"),
        F.when(F.col("missing") > 0, F.least("missing", "roomy.words")).otherwise(F.greatest("missing", -F.col("full.words"))).alias("change"),
    )
    return sampled.join(changes, F.col("row").eqNullSafe(F.col("at")), "left").withColumn("taken", words + F.coalesce("change", F.lit(0))).drop("at", "change")


def mix(docs: DataFrame, row_id: str, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How many words the mix takes of each document: (`row_id`, source, size, source_size, target, taken).

    Documents are taken whole, at most MAX_REPEATS times, but for one of a
    source that would else be off its target. A null or wordless
    text has size 0 and is never taken; documents with a null source are a
    source of their own. An empty table gives an empty result.
    """
    measured = stage(
        docs.select(F.col(row_id).alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(key, text).alias("mark")), "document-sizes"
    )
    targets = stage(source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-targets")
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = measured.join(targets.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from"))).drop("from")
    rated = joined.withColumn("whole", F.floor(ratio + 1e-9)).withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    sampled = balanced_copies(rated).withColumn("copies", F.col("whole") + F.col("chance").cast("long"))
    return with_part(sampled).select(F.col("row").alias(row_id), "source", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: every document as often as it is taken; of one taken in part, its first words."""
    rows, row = with_row_id(docs, key)
    often = free_name(docs, "_copies")
    lengths = F.transform(F.sequence(F.lit(0), F.col("taken") - 1, F.col("size")), lambda start: F.least(F.col("size"), F.col("taken") - start))
    copies = mix(rows, row, key, source, text).where("taken > 0").select(row, F.transform(lengths, lambda n: F.when(n < F.col("size"), n)).alias(often))
    words = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), F.col(often).cast("int")), " ")
    repeated = rows.join(copies, row).select(*docs.columns, F.explode(often).alias(often))
    return repeated.withColumn(text, F.when(F.col(often).isNull(), F.col(text)).otherwise(words)).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document: doc_id, size, source_size, target and taken."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs, "doc_id").select("doc_id", "size", "source_size", "target", "taken")
