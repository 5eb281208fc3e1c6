"""Very long, broken and lopsided input to the corpus operators. All texts and responses are made up for the tests."""

import gzip
import random
import time
import zlib

import pytest
from pyspark.sql import functions as F

from changeloom.llm import licenses, phrase_index, source_mix, token_shards, warc_derivatives


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000, "a" * 2_000_000, "x" + " \n" * 1_000_000 + " word"])
def test_two_million_like_characters_are_encoded(text):
    vocabulary = token_shards.read_vocabulary()
    assert token_shards.encoding(vocabulary).decode(token_shards.encode(text, vocabulary)) == text


def test_long_blanks_give_the_usual_ids():
    vocabulary, r = token_shards.read_vocabulary(), random.Random(1)
    for _ in range(30):
        run = "".join(r.choice([" ", "\n", "\t", "　"]) for _ in range(12_000))
        text = r.choice(["", "a", "1."]) + run + r.choice(["", "word", "...", " 's"]) + "\x1c" + run
        assert token_shards.encode(text, vocabulary) == token_shards.encoding(vocabulary).encode_ordinary(text)


@pytest.mark.parametrize("piece", ["<!--", "<script>", "<p ", "<a<", "</script", "<style></style "])
def test_unclosed_markup_is_read_once(piece):
    began = time.process_time()
    assert warc_derivatives.page_text("seen" + piece * (10_000_000 // len(piece))) == "seen"
    assert time.process_time() - began < 5


def test_text_of_markup():
    page = "<!DOCTYPE html><TITLE>a</TITLE>b <b>c</b>d<br/>1 < 2 &lt;p&gt;<!-- <p>x --> <script>if (a<b) '</p>'</SCRIPT >e<styled>f</styled><p>g<p"
    assert warc_derivatives.page_text(page) == "a\nb cd\n1 < 2 <p> ef\ng"


def response(headers, payload):
    http = b"HTTP/1.1 200 OK\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + payload
    return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: %d\r\n\r\n" % len(http) + http


def converted(headers, payload):
    records = warc_derivatives.derive(response(headers, payload))
    assert records[0]["type"] == "metadata"
    return records[1]["record"].decode().split("\r\n\r\n", 1)[1] if len(records) > 1 else None


def test_bodies_are_unpacked_and_decoded():
    page = "<p>Grüße</p>".encode()
    html = {"Content-Type": "text/html; charset=utf-8"}
    chunked = b"5;x=1\r\n" + page[:5] + b"\r\n" + b"%x\r\n" % (len(page) - 5) + page[5:] + b"\r\n0\r\n\r\n"
    bare = zlib.compressobj(wbits=-15)
    assert converted(html, page) == "Grüße"
    assert converted(html | {"Transfer-Encoding": "chunked"}, chunked) == "Grüße"
    assert converted(html | {"Transfer-Encoding": "chunked"}, page) == "Grüße"
    assert converted(html | {"Content-Encoding": "gzip"}, gzip.compress(page)) == "Grüße"
    assert converted(html | {"Content-Encoding": "gzip"}, page) == "Grüße"
    assert converted(html | {"Content-Encoding": "deflate"}, zlib.compress(page)) == "Grüße"
    assert converted(html | {"Content-Encoding": "deflate"}, bare.compress(page) + bare.flush()) == "Grüße"
    assert converted(html | {"Content-Encoding": "br"}, b"\x8b\x00") is None
    assert converted({"Content-Type": "text/html"}, '<meta charset="windows-1251"><p>Привет</p>'.encode("cp1251")) == "Привет"
    assert converted({"Content-Type": "text/html"}, "<p>Привет</p>".encode("utf-16")) == "Привет"
    assert converted({"Content-Type": "text/plain"}, b"a <b> c") == "a <b> c"
    assert converted({}, page) == "Grüße"
    assert converted({"Content-Type": "image/png"}, b"\x89PNG\r\n\x1a\n") is None


def test_kept_columns_may_have_the_names_of_results(spark):
    rows = spark.createDataFrame([("x", "y", response({}, b"<p>a</p>"))], "type string, made string, record binary")
    found = warc_derivatives.derive_records(rows, keep=("type", "made"))
    assert found.columns == ["type", "made", "_type", "record_id", "refers_to", "target_uri", "digest", "record"]
    assert {(r["type"], r["_type"]) for r in found.collect()} == {("x", "metadata"), ("x", "conversion")}


def test_unnamed_licence_file_stops_inheritance(spark):
    files = [
        (1, "LICENSE", "Released under the MIT License."), (2, "a.py", "x"), (3, "vendor/x/LICENSE", "All rights reserved. Do not copy."), (4, "vendor/x/a.py", "x"),
        (5, "vendor/y/a.py", "x"), (6, "vendor/x/b/LICENSE", None), (7, "vendor/x/c.py", "Licensed under CC BY-NC 4.0."),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(files, "id long, path string, text string"), "id").collect()
    assert {r["id"]: (r["license"], r["inherited_from"]) for r in found} == {
        1: ("MIT", None), 2: ("MIT", ""), 3: (None, "vendor/x"), 4: (None, "vendor/x"), 5: ("MIT", ""), 6: (None, "vendor/x/b"), 7: ("CC-BY-NC-4.0", None),
    }


def test_proximity_stays_within_a_document(spark):
    texts = [(1, "short"), (2, "item"), (3, "short"), (4, "a short b item"), (5, "item short")]
    items = spark.createDataFrame([("b", "short item")], "item_id string, text string")
    found = phrase_index.contamination(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), items, "doc_id").collect()
    assert {r["id"]: r["near_items"] for r in found} == {1: [], 2: [], 3: [], 4: ["b"], 5: ["b"]}


@pytest.mark.parametrize("long, short, count", [(1000, 10, 4), (50_000, 3, 400), (10, 10, 1)])
def test_sources_with_one_dominant_document_meet_their_target(spark, long, short, count):
    rows = [(0, "word " * long, "a"), *((i, "word " * short, "a") for i in range(1, count + 1)), (-1, "word\n" * (2 * long + 77), "b"), (-2, "w " * 999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix(docs, "doc_id").collect()
    for source in ("a", "b", None):
        taken = sum(r["taken"] for r in mixed if r["source"] == source)
        target = next(r["target"] for r in mixed if r["source"] == source)
        assert abs(taken - target) <= max(1, 0.01 * target)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in mixed)
    words = source_mix.mixed_documents(docs).groupBy("doc_id").agg(F.sum(source_mix.word_count(F.col("text"))).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in words} == {r["doc_id"]: r["taken"] for r in mixed if r["taken"]}
