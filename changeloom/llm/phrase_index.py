"""Benchmark decontamination over a positional inverted index of the training text.

The index is cut into segments of whole documents, as a search engine's is:
each segment lists, for every word it contains, the positions of that word.
Writing it needs no shuffle and no word's list grows beyond a segment. A
search sends each phrase only to the segments that hold its rarest word and
intersects the other words' lists there, shifted by their place in the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from changeloom.llm.tables import lower_ascii, stage, with_row_id

SEGMENT_WORDS = 2_000_000
# Free places between two documents of a segment, so that no match spans both.
DOCUMENT_GAP = 16
# A larger vocabulary of search words is joined by a shuffle instead.
MAX_BROADCAST_BYTES = 8_000_000
# Maps bytes to lower case, and those of ASCII characters other than letters and digits to spaces.
WORD_TABLE = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words of a text: runs of ASCII letters, digits and any non-ASCII characters."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def with_id(id_type: DataType, columns: str) -> StructType:
    """Schema of an `id` of the documents' own type, and other columns."""
    return StructType([StructField("id", id_type), *StructType.fromDDL(columns).fields])


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, "<u4"), dtype=np.int64)


def build_index(docs: DataFrame, row_id: str, text: str = "text", segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Write the positional index of every whole text and return it.

    Two kinds of rows share a segment: one per word (term, n, positions as
    packed differences) and one per document (its id, first position and
    number of words). Documents lie DOCUMENT_GAP positions apart.
    A null text is a document without words.
    """
    id_type = docs.schema[row_id].dataType
    schema = with_id(id_type, "segment string, term string, n long, first long, positions binary")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        ids, counts, numbers, vocabulary, held = [], [], [], {}, 0

        def close() -> Iterator[pa.RecordBatch]:
            name = uuid.uuid4().hex
            lengths = np.array(counts, np.int64)
            first = np.concatenate(([0], np.cumsum(lengths + DOCUMENT_GAP)[:-1]))
            all_ids = pa.concat_arrays(ids)
            yield record(all_ids, name, pa.nulls(len(first), pa.string()), lengths, first, pa.nulls(len(first), pa.binary()))
            if not vocabulary:
                return
            terms = np.concatenate(numbers)
            places = np.arange(len(terms)) + np.repeat(DOCUMENT_GAP * np.arange(len(lengths)), lengths)
            order = np.argsort(terms, kind="stable")
            used = np.bincount(terms, minlength=len(vocabulary))
            ends = np.cumsum(used)
            steps = np.diff(places[order], prepend=0)
            steps[ends[:-1]] = places[order][ends[:-1]]
            offsets = np.concatenate(([0], ends * 4)).astype(np.int32)
            lists = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(offsets), pa.py_buffer(steps.astype("<u4").tobytes())])
            yield record(pa.nulls(len(used), all_ids.type), name, pa.array([w.decode("utf-8", "replace") for w in vocabulary]), used, np.zeros(len(used), np.int64), lists)

        def record(own: pa.Array, name: str, term: pa.Array, n: np.ndarray, first: np.ndarray, lists: pa.Array) -> pa.RecordBatch:
            columns = [own, pa.array([name] * len(n), pa.string()), term, pa.array(n), pa.array(first), lists]
            return pa.RecordBatch.from_arrays(columns, ["id", "segment", "term", "n", "first", "positions"])

        for batch in batches:
            own, texts = batch.column(0), batch.column(1)
            start = 0
            for i in range(len(texts)):
                t = texts[i].as_py()
                found = t.encode("utf-8", "replace").translate(WORD_TABLE).split() if t else []
                for w in found:
                    if w not in vocabulary:
                        vocabulary[w] = len(vocabulary)
                numbers.append(np.fromiter(map(vocabulary.__getitem__, found), np.int32, len(found)))
                counts.append(len(found))
                held += len(found)
                if held >= segment_words:
                    ids.append(own.slice(start, i + 1 - start))
                    yield from close()
                    ids, counts, numbers, vocabulary, held, start = [], [], [], {}, 0, i + 1
            if start < len(texts):
                ids.append(own.slice(start))
        if counts:
            yield from close()

    return stage(docs.select(row_id, text).mapInArrow(segments, schema), "phrase-index")


def windows_of(items: DataFrame, item_id: str, text: str, window_words: int) -> DataFrame:
    """Every window of `window_words` consecutive words of the items: (phrase, item, words).

    An item with fewer words, but not none, is one window.
    """
    worded = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), words_of(F.col(text)).alias("words"))
    cut = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))), lambda i: F.slice("words", i, window_words)
    )
    windows = worded.where(F.size("words") > 0).select("item", F.explode(cut).alias("words")).distinct()
    return windows.select(F.sha2(F.concat_ws(" ", "item", "words"), 256).alias("phrase"), "item", "words")


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans sorted by start."""
    reach = np.maximum.accumulate(ends)
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[new], reach[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(reach) - 1]))]


def _search_segment(rows: pd.DataFrame, slop: int) -> pd.DataFrame:
    """Match the phrases sent to one segment; a row per document of the segment."""
    docs = rows[rows["kind"] == 0].sort_values("first")
    lists = {r.term: r.positions for r in rows[rows["kind"] == 1].itertuples()}
    opened: dict[str, np.ndarray] = {}
    first = docs["first"].to_numpy(np.int64)
    exact: list[tuple[int, int, int, str]] = []
    near: set[tuple[int, str]] = set()
    for phrase in rows[rows["kind"] == 2].itertuples():
        words = list(phrase.words)
        if any(w not in lists for w in words):
            continue
        for w in words:
            if w not in opened:
                opened[w] = _unpack(lists[w])
        order = sorted(range(len(words)), key=lambda i: (words[i] != phrase.term, len(opened[words[i]])))
        starts = opened[words[order[0]]] - order[0]
        close_by = starts
        for i in order[1:]:
            at = opened[words[i]]
            wanted = close_by + i
            after = at[np.minimum(np.searchsorted(at, wanted - slop), len(at) - 1)]
            close_by = close_by[np.abs(after - wanted) <= slop]
            if not len(close_by):
                break
        if not len(close_by):
            continue
        starts = close_by
        for i in order[1:]:
            at = opened[words[i]]
            starts = starts[at[np.minimum(np.searchsorted(at, starts + i), len(at) - 1)] == starts + i]
        anchor = order[0]
        near.update((int(d), phrase.item) for d in np.searchsorted(first, close_by + anchor, side="right") - 1)
        owner = np.searchsorted(first, starts, side="right") - 1
        exact.extend((int(d), int(s), int(s) + len(words), phrase.item) for d, s in zip(owner, starts))
    spans: list[list] = [[] for _ in range(len(docs))]
    items: list[set] = [set() for _ in range(len(docs))]
    nearby: list[set] = [set() for _ in range(len(docs))]
    for d, a, b, item in sorted(exact):
        spans[d].append((a - first[d], b - first[d]))
        items[d].add(item)
    for d, item in near:
        nearby[d].add(item)
    merged = [list(zip(*(x.tolist() for x in _merge(*np.array(s, np.int64).T)))) if s else [] for s in spans]
    return pd.DataFrame({
        "id": docs["id"].tolist(), "n_words": docs["n"].tolist(),
        "spans": [[{"start": a, "end": b} for a, b in m] for m in merged],
        "items": [sorted(x) for x in items], "near_items": [sorted(x) for x in nearby],
    })


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 2) -> DataFrame:
    """Search every phrase in the index; one row per indexed document, matches or not.

    Columns: id, n_words, spans (merged word ranges covered by exact matches),
    items (with an exact match) and near_items (with a proximity match: every
    word within `slop` words of its place as seen from the phrase's rarest
    word; exact matches included). Without phrases no document has a match.
    """
    if 2 * slop >= DOCUMENT_GAP:
        raise ValueError(f"slop has to be below {DOCUMENT_GAP // 2}")
    used = phrases.select(F.explode("words").alias("term")).distinct()
    if (used.agg(F.sum(F.octet_length("term") + 16)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        used = F.broadcast(used)
    postings = index.where("term is not null").join(used, "term", "left_semi")
    rarity = postings.groupBy("term").agg(F.sum("n").alias("uses"))
    ranked = (
        phrases.select("phrase", "item", "words", F.explode(F.array_distinct("words")).alias("term"))
        .join(rarity, "term", "left")
        .groupBy("phrase", "item", "words")
        .agg(F.min_by("term", F.struct(F.coalesce("uses", F.lit(0)), "term")).alias("term"))
    )
    no_words = F.lit(None).cast("array<string>")
    sent = ranked.join(postings.select("segment", "term"), "term")
    nothing = F.lit(None)
    id_type = index.schema["id"].dataType
    parts = [
        index.where("term is null").select("segment", F.lit(0).alias("kind"), "id", "term", "n", "first", "positions", nothing.cast("string").alias("item"), no_words.alias("words")),
        postings.select("segment", F.lit(1), nothing.cast(id_type), "term", "n", "first", "positions", nothing.cast("string"), no_words),
        sent.select("segment", F.lit(2), nothing.cast(id_type), "term", F.lit(0).cast("long"), F.lit(0).cast("long"), nothing.cast("binary"), "item", "words"),
    ]
    result = with_id(id_type, "n_words long, spans array<struct<start:long,end:long>>, items array<string>, near_items array<string>")
    return parts[0].union(parts[1]).union(parts[2]).groupBy("segment").applyInPandas(lambda rows: _search_segment(rows, slop), result)


def contamination(docs: DataFrame, items: DataFrame, row_id: str, text: str = "text", item_id: str = "item_id", item_text: str = "text", window_words: int = 13) -> DataFrame:
    """How much of each document repeats benchmark items.

    One row per document: id, n_words, n_hit (words inside an occurrence of
    an item's window), items, near_items, spans and contaminated (some words
    are hit, and at least one in twenty). A null or wordless text isn't
    contaminated; an item without words matches nothing.
    """
    found = find_phrases(build_index(docs, row_id, text), windows_of(items, item_id, item_text, window_words))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the rows whose text repeats benchmark items."""
    rows, row = with_row_id(docs, key)
    bad = contamination(rows, items, row, text).where("contaminated").select(F.col("id").alias(row))
    return rows.join(bad, row, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item
    ids joined by commas), contaminated and n_near_items.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), "doc_id")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", F.size("near_items").cast("long").alias("n_near_items"),
    )
