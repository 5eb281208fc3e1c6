"""Token shards, repeated passages, signatures, licences, secrets and WARC derivatives on small built tables."""

import glob
import random
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changeloom.llm import licenses, repeated_passages, secret_findings, spot_signatures, token_shards, warc_derivatives
from changeloom.session import shared_work_dir
from tests.llm.test_filters import odd_docs


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_a_bijection(size):
    order = token_shards.permute(np.arange(size), size, key=99)
    assert sorted(order) == list(range(size))
    assert size < 16 or list(order) != list(token_shards.permute(np.arange(size), size, key=98))


def test_shards_round_trip(spark):
    docs = odd_docs(spark)
    path = shared_work_dir(spark, "shards-test")
    vocabulary = token_shards.read_vocabulary()
    manifest = token_shards.write_training_order(docs, "doc_id", vocabulary, path, key=5, sequence_tokens=64, shard_sequences=50).orderBy("slot").collect()
    assert [m["slot"] for m in manifest] == list(range(len(manifest)))
    files = [glob.glob(f"{path}/shard={s}/*.txt") for s in range(manifest[-1]["shard"] + 1)]
    assert all(len(f) == 1 for f in files)
    records = np.concatenate([token_shards.read_shard(f[0], sequence_tokens=64) for f in files])
    assert [zlib.crc32(r.tobytes()) for r in records] == [m["checksum"] for m in manifest]
    resumed = token_shards.read_shard(files[0][0], start=7, sequence_tokens=64)
    assert (resumed[0] == records[7]).all() and manifest[7]["byte_offset"] == 7 * 129
    encode = token_shards.encoding(vocabulary).encode_ordinary
    assert (records != token_shards.END_OF_TEXT).sum() == sum(len(encode(r["text"] or "")) for r in docs.select("text").collect())


def test_packed_sequences_hold_the_texts_in_order(spark):
    texts = [(i, f"text {i} " * i) for i in range(40)]
    vocabulary = token_shards.read_vocabulary()
    rows = token_shards.pack_sequences(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), "doc_id", "text", vocabulary, 32).orderBy("part", "place").collect()
    ids = np.concatenate([np.frombuffer(r["tokens"], "<u2") for r in rows]).tolist()
    decoded = token_shards.encoding(vocabulary).decode([i for i in ids if i != token_shards.END_OF_TEXT])
    assert decoded == "".join(t for _, t in texts)
    assert sorted({d for r in rows for d in r["docs"]}) == list(range(40))


def test_empty_table_writes_no_shard(spark):
    path = shared_work_dir(spark, "shards-test")
    assert token_shards.write_training_order(odd_docs(spark).where("false"), "doc_id", token_shards.read_vocabulary(), path, key=5).count() == 0


def removed_by_definition(rows):
    result = {}
    for i, (doc, text) in enumerate(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if any(data[at : at + 50] in (t or "").encode() for d, t in rows if d is not None and (doc is None or d < doc)):
                gone[at : at + 50] = [True] * 50
        result[i] = (doc, len(data), sum(gone))
    return sorted(result.values(), key=repr)


def test_repeated_passages_equal_brute_force(spark):
    r = random.Random(4)
    noise = lambda n: "".join(r.choice("abcdefgh é") for _ in range(n))
    passage, line = noise(120), noise(49)
    rows = [(i, noise(r.randrange(200)) + r.choice([passage, passage[20:80], line, "ab" * 60, ""]) + noise(r.randrange(90))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "x" * 49), (53, "x" * 49), (54, "x" * 500), (55, "x" * 50), (None, passage), (3, rows[3][1]), (60, rows[3][1])]
    found = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()
    assert sorted(((f["id"], f["n_bytes"], f["n_removed"]) for f in found), key=repr) == removed_by_definition(rows)
    assert all(f["n_removed"] == sum(s["end"] - s["start"] for s in f["spans"]) for f in found)
    assert repeated_passages.find_repeats(spark.createDataFrame([], "doc_id long, text string"), "doc_id").count() == 0


def test_long_texts_are_cut_and_joined(spark):
    r = random.Random(8)
    noise = lambda n: "".join(r.choice("abcdefgh é") for _ in range(n))
    long, line = noise(2500), noise(400)
    rows = [(1, line), (2, noise(170) + line + noise(700) + line[:60]), (3, long), (4, long[700:1500] + noise(30) + long[:333]), (5, "z" * 1000), (6, "z" * 1234), (7, long), (8, None), (None, long)]
    found = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", block_bytes=200).collect()
    whole = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()
    assert sorted(((f["id"], f["n_bytes"], f["n_removed"]) for f in found), key=repr) == removed_by_definition(rows)
    assert sorted(found, key=repr) == sorted(whole, key=repr)


@pytest.mark.parametrize("empty", [[None], [""], [None, ""]])
def test_first_string_after_empty_texts_is_compared(spark, empty):
    r = random.Random(5)
    noise = lambda n: "".join(r.choice("abcdefgh") for _ in range(n))
    first, second = noise(50), noise(50)
    rows = [*enumerate(empty, 100), (7, first + noise(80)), (3, noise(60) + first), (5, second + noise(70)), (9, noise(60) + second)]
    for table in (rows, [*rows[: len(empty)], *rows[len(empty) + 2 :], *rows[len(empty) : len(empty) + 2]]):
        found = repeated_passages.find_repeats(spark.createDataFrame(table, "doc_id long, text string").coalesce(1), "doc_id").collect()
        assert sorted(((f["id"], f["n_bytes"], f["n_removed"]) for f in found), key=repr) == removed_by_definition(table)


def test_signatures_of_odd_texts(spark):
    texts = ["The cat of the house is on a mat", "the CAT, of the house; is on a mat!", None, "", "...", "cat", "dog", "the " * 5000, "the cat of the house is in a box"]
    rows = spark.createDataFrame(enumerate(texts), "i int, text string").select("i", spot_signatures.signatures(F.col("text")).alias("s")).withColumn("f", spot_signatures.fingerprint(F.col("s"))).orderBy("i").collect()
    prints = [r["f"] for r in rows]
    assert prints[0] == prints[1] and prints[2] == prints[3] and len(set(prints)) == 7
    assert 0 < len(set(rows[0]["s"]) & set(rows[8]["s"])) < len(rows[0]["s"])


def test_next_document_across_ranges(spark):
    ids = [*range(0, 900, 3), *range(100_000, 100_300), -50]
    rows = [(i, f"text {i}") for i in ids] + [(None, "no id"), (7_000_000, None)]
    found = {r["doc_id"]: r["next_text"] for r in spot_signatures.with_neighbour(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(ids, reverse=True)
    expected = {a: f"text {b}" for a, b in zip(order, order[1:])} | {order[-1]: "no id", None: "", 7_000_000: f"text {order[0]}"}
    assert found == expected
    assert spot_signatures.with_neighbour(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_alike_pairs_equal_brute_force(spark):
    r = random.Random(2)
    sets = {f"f{i}": set(r.sample(range(30), r.randrange(1, 25))) for i in range(80)}
    for i in range(40):
        sets[f"g{i}"] = set(list(sets[f"f{i}"])[1:]) | {100 + i}
    expected = {frozenset((a, b)) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    pairs = spot_signatures.alike_pairs(spark.createDataFrame([(k, list(v)) for k, v in sets.items()], "fingerprint string, spots array<long>")).collect()
    assert {frozenset((p["a"], p["b"])) for p in pairs} == expected and len(pairs) == len(expected)


def test_licences_are_found_and_inherited(spark):
    files = [
        (1, "lib/LICENSE", "MIT\n" + dict(reversed(licenses.TEMPLATES[:-2]))["MIT"]), (2, "lib/a/b/code.py", "print(1)"), (3, "lib/a/code.py", "# Licensed under the Apache License, Version 2.0."),
        (4, "other/x.py", None), (5, None, "Released under the MIT License."), (6, "lib/a/LICENSE.txt", "Licensed under CC BY-NC 4.0."), (7, "lib/a/c", "a driving licence costs money"), (7, "lib/a/c", "a driving licence costs money"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(files, "id long, path string, text string"), "id").collect()
    by_id = {r["id"]: (r["license"], r["inherited_from"]) for r in found}
    assert len(found) == 8
    assert by_id == {1: ("MIT", None), 2: ("CC-BY-NC-4.0", "lib/a"), 3: ("Apache-2.0", None), 4: (None, None), 5: ("MIT", None), 6: ("CC-BY-NC-4.0", None), 7: ("CC-BY-NC-4.0", "lib/a")}
    assert licenses.scan_licenses(spark.createDataFrame([], "id long, path string, text string"), "id").count() == 0


def test_complete_licence_files_are_named(spark):
    texts = dict(licenses.full_texts())
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "MPL-2.0", "Apache-2.0"]
    # Each text is wrapped anew and starts with a made-up owner, as in a project's own copy.
    wrapped = lambda text: "\n\n".join(textwrap.fill(part, 66) for part in text.split("\n\n"))
    files = [row for n in names for row in ((n, f"{n}/LICENSE", f"Copyright (c) 2019 Jo Example\n\n{wrapped(texts[n])}"), (n, f"{n}/src/a.py", "print(1)"))]
    files.append((None, "prose/LICENSE", "The cat of the house sat on the mat and looked at the rain in the garden for the rest of the day.\n" * 9))
    found = licenses.scan_licenses(spark.createDataFrame(files, "id string, path string, text string"), "id").collect()
    assert len(found) == len(files) and [(r["path"], r["license"]) for r in found if r["license"] != r["id"]] == []


def test_forest_tells_keys_from_words(spark):
    r = random.Random(8)
    # Random characters made up for the test; none is a real credential.
    key = lambda: "".join(r.choice("0123456789abcdefABCDEF") for _ in range(40))
    word = lambda: "".join(r.choice(["tion", "ment", "the", "ing", "able"]) for _ in range(6))
    rows = [(i, "app/config.ini", f"some words then token = {key()} and {word()} follows") for i in range(200)] + [(None, None, None), (900, None, ""), (901, "x", "short")]
    found = secret_findings.find_candidates(spark.createDataFrame(rows, "id long, path string, text string"), ("id",))
    assert found.count() == 400
    labelled = found.withColumn("is_secret", F.when(F.col("id") < 150, F.col("value").rlike("[0-9]")))
    judged = secret_findings.judge(found.where("id >= 150"), secret_findings.train_filter(labelled))
    assert judged.where(F.col("is_secret") != F.col("value").rlike("[0-9]")).count() == 0
    assert secret_findings.train_filter(labelled.where("false")) is None
    assert secret_findings.judge(found, None).where("is_secret").count() == 400


def test_every_key_of_a_word_is_a_candidate(spark):
    # Keys made up for the test; none is a real credential.
    a, b = "0a1b2c3d4e5f6a7b8c9d", "9f8e7d6c5b" * 4
    texts = [(1, f'see {{"id":"{a}","token":"{b}"}} for more'), (2, f"{a},{b}"), (3, f"secret: {b}"), (4, "no key")]
    found = secret_findings.find_candidates(spark.createDataFrame(texts, "id long, text string").withColumn("path", F.lit("x")), ("id",)).orderBy("id", "place", "part")
    assert [tuple(r) for r in found.drop("path").collect()] == [
        (1, 1, 0, a, 'see {"id":"', '","token":"'), (1, 1, 1, b, '","token":"', '"} for more'),
        (2, 0, 0, a, "", ","), (2, 0, 1, b, ",", ""), (3, 1, 0, b, "secret:", ""),
    ]
    near = secret_findings.with_features(found).where("id = 1").orderBy("part").collect()
    assert [(r["assigned"], r["secret_near"]) for r in near] == [(1.0, 1.0), (1.0, 1.0)]


def test_warc_derivatives_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title><script>x()</script></head><body><p>Café</p></body></html>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n{page}".encode("latin-1")
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n"
    rows = [(1, head.encode() + http + b"\r\n\r\n"), (2, None), (3, b""), (4, b"WARC/1.0\r\nWARC-Type: request\r\n\r\nGET /"), (5, b"\xff\xfe broken")]
    found = warc_derivatives.derive_records(spark.createDataFrame(rows, "n long, record binary"), keep=("n",))
    metadata, conversion = found.orderBy(F.desc("type")).collect()
    assert [metadata["type"], conversion["type"]] == ["metadata", "conversion"] and metadata["refers_to"] == conversion["refers_to"] == "<urn:x:1>"
    made, block = conversion["record"].decode().split("\r\n\r\n", 1)
    assert block == "A & B\nCafé" and f"Content-Length: {len(block.encode())}" in made and metadata["record_id"] in made
    assert warc_derivatives.sha1_digest(block.encode()) == conversion["digest"] and b"source-payload-digest: sha1:ABC" in metadata["record"]
    path = shared_work_dir(spark, "warc-test")
    warc_derivatives.write_warc(found.coalesce(1), path)
    assert open(glob.glob(f"{path}/part-*")[0], "rb").read().count(b"WARC/1.1\r\n") == 2


def test_metadata_keeps_every_header_of_the_response():
    # A response made up for the test.
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nVia: x\r\nSet-Cookie: b=2\r\nX-Empty:\r\n\r\nhello"
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-IP-Address: 192.0.2.7\r\nWARC-Concurrent-To: <urn:x:2>\r\nWARC-Concurrent-To: <urn:x:3>\r\n\r\n"
    metadata, _ = warc_derivatives.derive(head + http)
    lines = metadata["record"].decode().split("\r\n\r\n", 1)[1].split("\r\n")
    assert lines[:9] == [
        "http-status: HTTP/1.1 200 OK", "http-set-cookie: a=1", "http-via: x", "http-set-cookie: b=2", "http-x-empty: ",
        "source-type: response", "source-ip-address: 192.0.2.7", "source-concurrent-to: <urn:x:2>", "source-concurrent-to: <urn:x:3>",
    ]


def test_pipeline_over_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        assert apply(spark, docs, odd).columns == docs.columns
    assert corpus_pipeline.run(spark, odd).count() > 100
