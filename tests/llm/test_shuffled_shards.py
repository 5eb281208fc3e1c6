"""Shuffled shards hold every row once, in equal numbers and in random order."""

import tempfile
from collections import Counter

import numpy as np
import pytest

from changeloom.llm.shuffled_shards import document_shards, place_of, read_shuffled, write_shuffled
from changeloom.session import shared_work_dir

SCHEMA = "doc_id long, text string, shard string, bucket int"


@pytest.mark.parametrize("rows, shards", [(1, 24), (24, 24), (25, 24), (100, 7), (6, 1)])
def test_places_are_gapless_and_even(rows, shards):
    shard, slot = place_of(np.arange(rows), rows, shards)
    held = Counter(shard.tolist())
    assert max(held.values()) - (min(held.values()) if len(held) == shards else 0) <= 1
    assert sorted(zip(shard.tolist(), slot.tolist())) == [(s, i) for s in sorted(held) for i in range(held[s])]


def shuffled(spark, docs, **options):
    path = shared_work_dir(spark, "shuffled-test")
    write_shuffled(docs, "doc_id", path, **options)
    return sorted((r["shard"], r["slot"], tuple(r["record"])) for r in read_shuffled(spark, path, docs.schema).collect())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i}", "a", i) for i in range(3000)] + [(7, "copy", None, 1)] * 1500
    rows += [(None, None, None, None), (None, None, None, None), (9000, "", "x", 0), (9001, "long " * 400_000, "x", 0)]
    folder = tempfile.mkdtemp(prefix="documents-") + "/documents.parquet"
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(folder)
    return spark.read.parquet(folder)


def test_every_row_once_in_equal_shards(spark, docs):
    placed = shuffled(spark, docs, shards=5, seed=3)
    held = Counter(s for s, _, _ in placed)
    assert max(held.values()) - min(held.values()) <= 1 and len(held) == 5
    assert [(s, i) for s, i, _ in placed] == [(s, i) for s in range(5) for i in range(held[s])]
    assert Counter(r for *_, r in placed) == Counter(map(tuple, docs.collect()))


def test_order_is_repeatable_and_depends_on_the_seed(spark, docs):
    once = shuffled(spark, docs, shards=5, seed=3)
    assert once == shuffled(spark, docs, shards=5, seed=3)
    other = shuffled(spark, docs, shards=5, seed=4)
    assert sum(a == b for a, b in zip(once, other)) < len(once) / 4


def test_order_looks_random(spark, docs):
    order = [r[0] for *_, r in shuffled(spark, docs, shards=5, seed=3) if r[2] == "a"]
    assert abs(np.corrcoef(np.arange(len(order)), order)[0, 1]) < 0.1
    assert 0.45 < np.mean(np.diff(order) > 0) < 0.55
    copies = Counter(s for s, _, r in shuffled(spark, docs, shards=5, seed=3) if r[1] == "copy")
    assert max(copies.values()) < 1.25 * min(copies.values())


def test_small_buckets_and_empty_table(spark, docs):
    assert Counter(r for *_, r in shuffled(spark, docs, shards=2, bucket_bytes=4000)) == Counter(map(tuple, docs.collect()))
    assert shuffled(spark, docs.where("false")) == []


def test_report_covers_all_documents(spark, sf001):
    report = document_shards(spark, sf001)
    assert report.select("doc_id").distinct().count() == report.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
