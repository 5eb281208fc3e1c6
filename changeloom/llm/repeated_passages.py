"""Remove passages of at least 50 bytes that an earlier document already has.

Whether a passage repeats is read off sorted suffixes, but the corpus has far
too many to sort at once. Three steps keep the work and the memory small:

1. Every 50-byte string contains a 16-byte anchor, chosen by content alone, so
   equal strings have equal anchors at the same place. Strings whose anchor
   occurs once in the corpus can't repeat and are left out.
2. The rest are grouped by anchor. A group's text is short frames around its
   anchors, and its suffixes are sorted one bucket (distance from the anchor)
   at a time.
3. Suffixes that agree in their first bytes would need long comparisons. Every
   eighth position of a frame belongs to a cover sample, whose 42-byte strings
   are ranked beforehand; any suffix reaches a sample position within 8 bytes,
   and two ranks settle the tie there. (As frames are aligned at their anchors,
   one residue modulo 8 is a difference cover for all suffixes that can tie.)

Texts travel in compressed blocks of many documents; only anchors' hashes and
frames are exchanged between blocks, each once per block however often it
occurs there. A text longer than a block is cut into parts that overlap by 49
bytes, and its parts are put together again at the end.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.tables import stage

LENGTH = 50
ANCHOR = 16
CHOICES = LENGTH - ANCHOR + 1
FRAME = LENGTH + CHOICES - 1
STEP = 8
RANKED = LENGTH - STEP
BLOCK_BYTES = 4_000_000
CHUNK_BYTES = 200_000
BUCKET_BYTES = 64_000_000
LEAST_BUCKETS = 32
FRAMES_AT_ONCE = 100_000
PIECE = "kind int, block string, bucket int, ids array<long>, sizes array<long>, data binary, extra binary, text string, part int"
RESULT = "id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept_sha256 string"


def make_blocks(docs: DataFrame, row_id: str, text: str, block_bytes: int) -> DataFrame:
    """Pack documents into compressed blocks of about `block_bytes` and stage them; longer texts become several blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        ids, texts, held = [], [], 0

        def block(ids: list, texts: list, **part: object) -> pa.RecordBatch:
            row = {"kind": 0, "block": uuid.uuid4().hex, "ids": ids, "sizes": [len(t) for t in texts], "data": compress(b"".join(texts)), **part}
            return pa.RecordBatch.from_pylist([row], PIECES)

        for batch in batches:
            for i, t in zip(batch.column(0), batch.column(1)):
                whole = memoryview(t.as_buffer()) if t.is_valid else b""
                if len(whole) > block_bytes:
                    name = uuid.uuid4().hex
                    for part, start in enumerate(range(0, len(whole), block_bytes)):
                        yield block([i.as_py()], [whole[start : start + block_bytes + LENGTH - 1]], text=name, part=part)
                    continue
                ids.append(i.as_py())
                texts.append(bytes(whole))
                held += len(whole) + 16
                if held >= block_bytes:
                    yield block(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield block(ids, texts)

    return stage(docs.select(F.col(row_id).cast("long"), F.col(text).cast("binary")).mapInArrow(pack, PIECE), "text-blocks", "none")


PIECES = pa.schema([
    ("kind", pa.int32()), ("block", pa.string()), ("bucket", pa.int32()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("data", pa.binary()), ("extra", pa.binary()),
    ("text", pa.string()), ("part", pa.int32()),
])
REMOVED = pa.schema([
    ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("kept_sha256", pa.string()),
])
REMOVED_PARTS = pa.schema([*REMOVED, ("text", pa.string()), ("part", pa.int32()), ("data", pa.binary()), ("gone", pa.binary())])


def pieces(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, PIECES)


def open_block(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a block and the end of each of its documents."""
    sizes = np.array(row["sizes"], np.int64)
    data = zstandard.ZstdDecompressor().decompress(row["data"], max_output_size=int(sizes.sum()) or 1)
    return np.frombuffer(data, np.uint8), np.cumsum(sizes)


def _chunk_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    word = data.astype(np.uint64)
    for shift in (1, 2, 4):
        word = word[:-shift] | (word[shift:] << np.uint64(8 * shift))
    mixed = word[:-8] * np.uint64(0x9E3779B97F4A7C15) + (word[8:] ^ (word[8:] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    least = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(mixed), dtype=np.uint64)
    span = 1
    while 2 * span <= CHOICES:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < CHOICES:
        least = np.minimum(least[: span - CHOICES], least[CHOICES - span :])
    inside = np.ones(len(data) + 1, bool)
    near_end = ends[:, None] - np.arange(1, LENGTH)
    inside[near_end[near_end >= 0]] = False
    starts = np.flatnonzero(inside[: len(least)])
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    return starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts, anchors[new], mixed[anchors[new]]


def anchor_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last start of the strings that share an anchor, the anchor's place and its hash."""
    found = []
    for low in range(0, max(len(data) - LENGTH + 1, 0), CHUNK_BYTES):
        high = min(low + CHUNK_BYTES + LENGTH - 1, len(data))
        own = ends[np.searchsorted(ends, low, side="right") : np.searchsorted(ends, high, side="right")]
        a, b, c, h = _chunk_runs(data[low:high], own - low)
        found.append((a + low, b + low, c + low, h))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    first, last, anchor, hashes = (np.concatenate(x) for x in zip(*found))
    # A run that goes on in the next chunk is one run.
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    return first[new], last[np.append(new[1:], len(last)) - 1] if len(last) else last, anchor[new], hashes[new]


def by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Indexes of the hashes of each bucket, in order."""
    own = ((hashes & np.uint64(0xFFFFFF)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    cuts = np.flatnonzero(np.diff(own[order], prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(order))):
        yield int(own[order[a]]), order[a:b]


def _distinct_anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Upper 40 bits of a bucket's hashes without repeats, which one each anchor has, and how often each occurs."""
    return np.unique(hashes >> np.uint64(24), return_inverse=True, return_counts=True)


def _anchor_hashes(blocks: DataFrame, buckets: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = anchor_runs(*open_block(row))[3]
                rows = []
                for b, own in by_bucket(hashes, buckets):
                    values, _, counts = _distinct_anchors(hashes[own])
                    rows.append({"kind": 1, "block": row["block"], "bucket": b, "data": values.view(np.uint8).reshape(-1, 8)[:, :5].tobytes(), "extra": np.packbits(counts > 1).tobytes()})
                yield from pieces(rows).to_batches()

    return blocks.mapInArrow(run, PIECE)


def _mark_repeated(group: pa.Table) -> pa.Table:
    """For each block's distinct anchors of one bucket, a bit telling whether the anchor occurs more than once in the corpus."""
    rows = group.to_pylist()
    counts = [len(r["data"]) // 5 for r in rows]
    wide = np.zeros((sum(counts), 8), np.uint8)
    wide[:, :5] = np.frombuffer(b"".join(r["data"] for r in rows), np.uint8).reshape(-1, 5)
    values = wide.view("<u8").ravel()
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    repeated = np.concatenate([np.unpackbits(np.frombuffer(r["extra"], np.uint8), count=n) for r, n in zip(rows, counts)]).astype(bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    parts = np.split(repeated, np.cumsum(counts)[:-1])
    return pieces([{"kind": 1, "block": r["block"], "bucket": r["bucket"], "data": np.packbits(p).tobytes()} for r, p in zip(rows, parts) if p.any()])


def _frames(group: list[dict], buckets: int) -> Iterator[tuple]:
    """Distinct frames of a block's repeated anchors by bucket: (bucket, frames, range of starts, smallest document, runs, frame of each run)."""
    block = next(r for r in group if r["kind"] == 0)
    masks = {r["bucket"]: r["data"] for r in group if r["kind"] == 1}
    data, ends = open_block(block)
    first, last, anchor, hashes = anchor_runs(data, ends)
    ranks = np.array([np.iinfo(np.int64).max if i is None else i for i in block["ids"]], np.int64)
    padded = np.concatenate((np.zeros(CHOICES, np.uint8), data, np.zeros(LENGTH, np.uint8)))
    for bucket, own in by_bucket(hashes, buckets):
        if bucket not in masks:
            continue
        values, which, _ = _distinct_anchors(hashes[own])
        own = own[np.unpackbits(np.frombuffer(masks[bucket], np.uint8), count=len(values)).astype(bool)[which]]
        docs = ranks[np.searchsorted(ends, first[own], side="right")]
        order = np.argsort(docs, kind="stable")
        own, docs = own[order], docs[order]
        low = anchor[own] - (CHOICES - 1)
        bounds = np.stack((first[own] - low, last[own] - low), axis=1)
        place, kinds, found, frame_of = np.arange(FRAME), [], [], []
        for at in range(0, len(own), FRAMES_AT_ONCE):
            part = slice(at, at + FRAMES_AT_ONCE)
            frames = padded[(low[part] + CHOICES)[:, None] + place]
            frames[(place < bounds[part, :1]) | (place >= bounds[part, 1:] + LENGTH)] = 0
            whole = np.ascontiguousarray(np.concatenate((frames, bounds[part].astype(np.uint8)), axis=1)).view(f"V{FRAME + 2}").ravel()
            kind, earliest, which = np.unique(whole, return_index=True, return_inverse=True)
            frame_of.append(which + sum(map(len, kinds)))
            kinds.append(kind)
            found.append(earliest + at)
        kind, earliest, which = np.unique(np.concatenate(kinds), return_index=True, return_inverse=True)
        kept = np.concatenate(found)[earliest]
        frames = kind.view(np.uint8).reshape(-1, FRAME + 2)[:, :FRAME]
        yield bucket, frames, bounds[kept], docs[kept], (first[own], last[own], low, docs), which[np.concatenate(frame_of)]


def _word(frames: np.ndarray, at: int) -> np.ndarray:
    return np.ascontiguousarray(frames[:, at : at + 8]).view(">u8").ravel().astype(np.uint64)


def _runs_of_equal(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order by several keys, and where each run of equal ones begins."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        s = k[order]
        new[1:] |= s[1:] != s[:-1]
    return order, np.flatnonzero(new)


def earlier_elsewhere(frames: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each frame, bit s is set if its 50-byte string from byte s on also lies in a frame of a smaller document."""
    found = np.zeros(len(frames), np.uint64)
    ranks = {}
    for at in range((CHOICES - 1) % STEP, CHOICES + STEP, STEP):
        usable = np.flatnonzero((bounds[:, 0] <= at) & (bounds[:, 1] > at - STEP))
        part = frames[usable]
        order, cuts = _runs_of_equal([_word(part, at + k) for k in (*range(0, RANKED - 8, 8), RANKED - 8)])
        rank = np.zeros(len(frames), np.int64)
        rank[usable[order]] = np.repeat(np.arange(len(cuts)), np.diff(np.append(cuts, len(order))))
        ranks[at] = rank
    for start in range(CHOICES):
        own = np.flatnonzero((bounds[:, 0] <= start) & (start <= bounds[:, 1]))
        if len(own) < 2:
            continue
        sample = start + ((CHOICES - 1) % STEP - start) % STEP
        part = frames[own]
        order, cuts = _runs_of_equal([_word(part, start), ranks[sample][own], _word(part, start + LENGTH - 8)])
        least = np.minimum.reduceat(docs[own[order]], cuts)
        repeated = np.repeat(least, np.diff(np.append(cuts, len(order)))) < docs[own[order]]
        found[own[order[repeated]]] |= np.uint64(1 << start)
    return found


def _ranges(gone: np.ndarray, at: int = 0) -> list[dict]:
    """Maximal runs of removed bytes; `at` is the place of the first byte."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)) + at
    return [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


def _join_parts(rows: Iterator[dict], block_bytes: int) -> dict:
    """Result row of a long text from its parts in order; what a part removes of its overlap also goes from the next part."""
    digest, spans, at, over, n_removed = hashlib.sha256(), [], 0, np.zeros(0, bool), 0
    for row in rows:
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), np.uint8)
        gone = np.unpackbits(np.frombuffer(row["gone"], np.uint8), count=len(data)).astype(bool)
        gone[: len(over)] |= over
        gone, over = gone[:block_bytes], gone[block_bytes:]
        digest.update(data[:block_bytes][~gone].tobytes())
        more = _ranges(gone, at)
        if spans and more and spans[-1]["end"] == more[0]["start"]:
            more[0]["start"] = spans.pop()["start"]
        spans += more
        at += len(gone)
        n_removed += int(gone.sum())
    return {"id": row["id"], "n_bytes": at, "n_removed": n_removed, "spans": spans, "kept_sha256": digest.hexdigest()}


def find_repeats(docs: DataFrame, row_id: str, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which bytes of each text to remove: (id, n_bytes, n_removed, spans, kept_sha256).

    A byte goes if a 50-byte string covering it (in UTF-8) also starts in a
    document with a smaller integer `row_id`; a null id counts as larger than
    any. Strings are judged on the texts as given. spans are the maximal
    removed ranges. A null text has no bytes; texts under 50 bytes stay whole.
    Rows with equal ids don't remove anything from each other. Memory per task
    is bounded by `block_bytes`, not by the longest text.
    """
    blocks = make_blocks(docs, row_id, text, block_bytes)
    total = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = LEAST_BUCKETS + total // BUCKET_BYTES
    marks = stage(_anchor_hashes(blocks, buckets).groupBy("bucket").applyInArrow(_mark_repeated, PIECE), "repeated-anchors")

    def send_frames(group: pa.Table) -> pa.Table:
        pack = zstandard.ZstdCompressor(level=1).compress
        rows = group.to_pylist()
        name = rows[0]["block"]
        return pieces([
            {"kind": 2, "block": name, "bucket": b, "data": pack(frames.tobytes()), "extra": pack(np.column_stack((bounds, docs)).astype("<i8").tobytes())}
            for b, frames, bounds, docs, _, _ in _frames(rows, buckets)
        ])

    def compare(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        rows = group.to_pylist()
        frames = np.frombuffer(b"".join(unpack(r["data"]) for r in rows), np.uint8).reshape(-1, FRAME)
        facts = [np.frombuffer(unpack(r["extra"]), "<i8").reshape(-1, 3) for r in rows]
        all_facts = np.concatenate(facts)
        found = earlier_elsewhere(frames, all_facts[:, :2], all_facts[:, 2])
        parts = np.split(found, np.cumsum([len(f) for f in facts])[:-1])
        return pieces([{"kind": 2, "block": r["block"], "bucket": r["bucket"], "data": p.astype("<u8").tobytes()} for r, p in zip(rows, parts)])

    answers = stage(blocks.union(marks).groupBy("block").applyInArrow(send_frames, PIECE).groupBy("bucket").applyInArrow(compare, PIECE), "repeated-strings")

    def remove(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        block = next(r for r in rows if r["kind"] == 0)
        answer = {r["bucket"]: np.frombuffer(r["data"], "<u8") for r in rows if r["kind"] == 2}
        data, ends = open_block(block)
        change = np.zeros(len(data) + 1, np.int32)
        for bucket, _, _, earliest, (first, last, low, own), frame_of in _frames(rows, buckets):
            bits = np.where(own > earliest[frame_of], np.uint64(0xFFFFFFFFFFFFFFFF), answer[bucket][frame_of])
            for start in range(CHOICES):
                at = low + start
                hit = at[(at >= first) & (at <= last) & ((bits >> np.uint64(start)) & np.uint64(1)).astype(bool)]
                np.add.at(change, hit, 1)
                np.add.at(change, hit + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        if block["part"] is not None:
            facts = {"id": block["ids"][0], "text": block["text"], "part": block["part"], "data": block["data"], "gone": np.packbits(gone).tobytes()}
            return pa.Table.from_pylist([facts], REMOVED_PARTS)
        made, start = [], 0
        for i, end in zip(block["ids"], ends.tolist()):
            own = gone[start:end]
            made.append({"id": i, "n_bytes": end - start, "n_removed": int(own.sum()), "spans": _ranges(own), "kept_sha256": hashlib.sha256(data[start:end][~own].tobytes()).hexdigest()})
            start = end
        return pa.Table.from_pylist(made, REMOVED_PARTS)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["text"]):
            yield pa.RecordBatch.from_pylist([_join_parts(parts, block_bytes)], REMOVED)

    removed = stage(blocks.union(marks).union(answers).groupBy("block").applyInArrow(remove, f"{RESULT}, text string, part int, data binary, gone binary"), "removed-bytes")
    long_texts = removed.where("part IS NOT NULL").repartition("text").sortWithinPartitions("text", "part").mapInArrow(join, RESULT)
    return removed.where("part IS NULL").select(*REMOVED.names).union(long_texts)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier one: doc_id, n_bytes, n_removed, n_spans and kept_sha256."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_repeats(docs, "doc_id")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
