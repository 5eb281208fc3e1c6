"""Language ID, near-duplicates, contamination and source mix on small built tables, against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from changeloom.llm import language_id, phrase_index, simhash_near, source_mix
from changeloom.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string"
# Made-up sentences for the tests.
ENGLISH = "the cat and the dog went to the river with their old friend and they were happy there"
GERMAN = "der hund und die katze gingen mit ihrem alten freund an den fluss und waren dort sehr froh"


def shuffled(sentence, seed, words=30):
    r = random.Random(seed)
    return " ".join(r.choice(sentence.split()) for _ in range(words))


def odd_docs(spark):
    """Nulls in every column, empty, wordless, repeated and very long rows, and columns whose names clash."""
    rows = [(i, shuffled(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de", f"s{i % 3}") for i in range(60)]
    rows += [(None, None, None, None), (100, "", "en", None), (101, " \t\n", None, "s1"), (102, "!!! 123 ...", "de", "s1"), (None, "word", None, "s9")]
    rows += [(5, shuffled(ENGLISH, 5), "en", "s2")] * 2 + [(103, "wort " * 60_000, "de", "s0")]
    return spark.createDataFrame(rows, DOCS).withColumns({"_row": F.lit(1), "print": F.lit("x"), "_copies": F.lit(2), "component_id": F.lit(3)})


def test_language_of_held_out_texts(spark):
    docs = odd_docs(spark)
    net = language_id.train(docs.where("doc_id < 40"))
    found = {r["doc_id"]: r["found"] for r in docs.where("doc_id >= 40").select("doc_id", language_id.language_of(net, F.col("text")).alias("found")).collect()}
    assert all(found[i]["lang"] == ("en" if i % 2 else "de") for i in range(40, 60))
    assert all(0 <= f["score"] <= 1 for f in found.values())
    assert [found[i]["lang"] for i in (100, 101, 102)] == ["und"] * 3
    assert found[103]["lang"] in ("de", "en")


def test_language_filter_keeps_texts_with_letters(spark):
    docs = odd_docs(spark)
    kept = language_id.identified(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - 4
    assert language_id.identified(docs.where("false")).count() == 0


def test_language_filter_labels_unlabelled_texts(spark):
    docs = odd_docs(spark).withColumn("lang", F.when(F.col("doc_id") < 40, F.col("lang")))
    kept = language_id.identified(docs).where("doc_id BETWEEN 40 AND 59").collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {i: "en" if i % 2 else "de" for i in range(40, 60)}
    unlabelled = language_id.identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert unlabelled.count() == docs.count() - 4 and unlabelled.where("lang IS NOT NULL").count() == 0


def test_copies_of_a_text_teach_once(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(language_id, "fit", lambda texts, labels, seed: taught.extend(texts))
    texts = [("same text", "en")] * 500 + [(f"other text {i}", "en") for i in range(20)]
    language_id.train(spark.createDataFrame(texts, "text string, lang string"), per_label=1000)
    assert len(taught) == len(set(taught)) == 21


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", [None, "", "One", "one two", "A b C d e", shuffled(ENGLISH, 1, 400), "é ü x y\x0bz"])
def test_fingerprint_by_definition(text):
    assert simhash_near.fingerprint(text) == plain_fingerprint(text)


def test_close_pairs_equal_brute_force(spark):
    r = random.Random(3)
    prints = set()
    for _ in range(60):
        base = r.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in r.sample(range(64), k)) for k in (0, 1, 2, 3, 4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    pairs = simhash_near.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert {frozenset(p) for p in pairs} == expected


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(101, 100), (100, 100), (102, 101)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_one_row_of_each_near_group_stays(spark):
    docs = odd_docs(spark)
    kept = simhash_near.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(5) == 1 and 100 in ids and 101 not in ids
    assert simhash_near.keep_one_of_each(docs.where("false")).count() == 0


def test_contamination_spans_and_proximity(spark):
    item = " ".join(f"w{i}" for i in range(20))
    texts = [
        (1, f"before {item.upper()} after"), (2, " ".join(f"w{i}" for i in range(12))), (3, None), (4, "SHORT item!"), (5, "short x item"),
        (6, "pad " * 400 + " ".join(f"w{i}" for i in range(13))), (7, ""), (None, item),
    ]
    items = spark.createDataFrame([("a", item), ("b", "short item"), ("c", None), ("d", "...")], "item_id string, text string")
    found = {r["id"]: r for r in phrase_index.contamination(spark.createDataFrame(texts, "doc_id long, text string"), items, "doc_id").collect()}
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["items"], found[i]["contaminated"]) for i in (1, 2, 3, 4, 5, 6, 7, None)] == [
        (22, 20, ["a"], True), (12, 0, [], False), (0, 0, [], False), (2, 2, ["b"], True), (3, 0, [], False), (413, 13, ["a"], False), (0, 0, [], False), (20, 20, ["a"], True),
    ]
    assert found[5]["near_items"] == ["b"] and found[1]["spans"] == [(1, 21)]


def test_decontamination_of_odd_rows(spark):
    docs = odd_docs(spark)
    items = spark.createDataFrame([(1, shuffled(ENGLISH, 5))], "item_id long, text string")
    kept = phrase_index.without_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert phrase_index.without_contaminated(docs, items.where("false")).count() == docs.count()
    assert phrase_index.without_contaminated(docs.where("false"), items).count() == 0


def test_words_are_counted_by_definition(spark):
    texts = [None, "", " ", "\t\n ", "a", " a", "a ", " a  b\r\nc ", "ü\u00a0x \u2028 y", "w w w", "\U0001f600 \U0001f600\U0001f600", "x" * 300_000, "ab " * 300_000, " " * 300_000 + "z"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    found = {r["i"]: r["n"] for r in table.select("i", source_mix.word_count(F.col("text")).alias("n")).collect()}
    assert found == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}


def test_targets_are_shared_and_limited(spark):
    sizes = [("a", 1000), ("b", 10), ("c", 500), (None, 90), ("d", 0)]
    found = {r["source"]: r["target"] for r in source_mix.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    assert found["b"] == 30 and found["d"] == 0 and found[None] == 270
    assert found["c"] == pytest.approx(3 * found["a"]) and sum(found.values()) == pytest.approx(1600)


def test_settling_keeps_both_totals():
    r = np.random.default_rng(1)
    sizes, chances = r.integers(1, 500, 900), np.full(900, 0.37)
    taken = source_mix.settle(chances, sizes, 5, land=True)
    assert set(taken) <= {0.0, 1.0}
    assert abs(taken.sum() - chances.sum()) <= 3 and abs(taken @ sizes - chances @ sizes) <= 30


def test_mix_of_odd_rows(spark):
    docs = odd_docs(spark)
    rows = source_mix.mix(docs.withColumn("n", F.monotonically_increasing_id()), "n").collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert source_mix.mixed_documents(docs.where("false")).count() == 0
