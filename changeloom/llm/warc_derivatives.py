"""Derive metadata and plain-text records from WARC response records.

Every response gives a `metadata` record with its WARC fields, HTTP headers
and digests and, unless it is an image or other data, a `conversion` record
with the page's text. Both name the response in WARC-Refers-To and carry its
URI and date, so the derivatives can be stored apart from the crawl and traced
back to it.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.tables import free_name

TAG = re.compile(r"<(?:(!--)|/?([a-zA-Z][a-zA-Z0-9]*)|[!/?])")
# Elements whose content is not shown, with the start of what closes them.
HIDDEN = {name: re.compile(f"</{name}", re.I) for name in ("script", "style", "template", "noscript")}
BLOCKS = set("p br div li ul ol h1 h2 h3 h4 h5 h6 tr table title article section nav header footer blockquote pre".split())
BLANKS = re.compile(r"[^\S\n]+")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
# Bytes of a page in which its markup may name the character set.
DECLARED_WITHIN = 4096
BYTE_ORDER_MARKS = {b"\xef\xbb\xbf": "utf-8", b"\xff\xfe": "utf-16", b"\xfe\xff": "utf-16"}
# Fields of a response that its derivatives carry in their own heads.
LINKED = {"warc-record-id", "warc-target-uri", "warc-date"}
RESULT = "array<struct<type:string,record_id:string,refers_to:string,target_uri:string,digest:string,record:binary>>"


def page_text(markup: str) -> str:
    """Visible text of an HTML page, one line per block, blanks squeezed.

    The markup is read once from start to end. A comment, tag or hidden
    element that is never closed reaches to the end.
    """
    shown, at = [], 0
    while tag := TAG.search(markup, at):
        shown.append(markup[at : tag.start()])
        name = (tag[2] or "").lower()
        end = markup.find("-->" if tag[1] else ">", tag.end())
        if name in HIDDEN and markup[tag.start() + 1] != "/" and end >= 0:
            closing = HIDDEN[name].search(markup, end)
            end = markup.find(">", closing.end()) if closing else -1
        if end < 0:
            break
        shown.append("\n" if name in BLOCKS else " " if tag[1] or name in HIDDEN else "")
        at = end + (3 if tag[1] else 1)
    else:
        shown.append(markup[at:])
    lines = (BLANKS.sub(" ", line).strip() for line in html.unescape("".join(shown)).split("\n"))
    return "\n".join(line for line in lines if line)


def without_chunks(body: bytes) -> bytes:
    """Body of a chunked transfer, as far as it is complete; one stored without its chunk sizes is returned as it is."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at, at + 100)) >= 0:
        try:
            size = int(body[at:line].partition(b";")[0], 16)
        except ValueError:
            break
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
    return b"".join(parts) if parts else body


def unpacked(body: bytes, coding: str) -> bytes | None:
    """Body without its content coding, as far as it can be read; None for an unknown coding or broken data.

    Crawlers often store bodies unpacked under their old headers, so a gzip body without gzip's mark is taken as plain.
    """
    for name in reversed([c.strip().lower() for c in coding.split(",")]):
        if name in ("", "identity") or "gzip" in name and not body.startswith(b"\x1f\x8b"):
            continue
        if name not in ("gzip", "x-gzip", "deflate"):
            return None
        plain = None
        for kind in (47, -15):  # with a gzip or zlib head, or bare
            try:
                plain = zlib.decompressobj(kind).decompress(body)
                break
            except zlib.error:
                continue
        if plain is None:
            return None
        body = plain
    return body


def text_of(http: dict[str, str], payload: bytes) -> str | None:
    """Plain text of a response; None unless it is HTML or other text that can be read. Without a type it counts as HTML."""
    kind = http.get("content-type", "text/html").partition(";")[0].strip().lower()
    if not (kind.startswith("text/") or kind == "application/xhtml+xml"):
        return None
    body = without_chunks(payload) if "chunked" in http.get("transfer-encoding", "").lower() else payload
    body = unpacked(body, http.get("content-encoding", ""))
    if body is None:
        return None
    named = CHARSET.search(http.get("content-type", "")) or ("html" in kind and CHARSET.search(body[:DECLARED_WITHIN].decode("latin-1"))) or None
    charset = next((c for mark, c in BYTE_ORDER_MARKS.items() if body.startswith(mark)), named[1] if named else "utf-8")
    try:
        markup = body.decode(charset, "replace")
    except (LookupError, UnicodeError):
        markup = body.decode("utf-8", "replace")
    markup = markup.removeprefix("\ufeff")
    return page_text(markup) if "html" in kind else markup


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_head(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and all header fields in order, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")
    return lines[0], [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines[1:]) if k.strip()]


def build_record(kind: str, source: dict[str, str], content_type: str, block: bytes, more: dict[str, str]) -> dict:
    """A record about `source`, with an id derived from the source's id and the kind."""
    refers_to = source.get("warc-record-id", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{kind}')}>"
    digest = sha1_digest(block)
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""), "WARC-Block-Digest": digest, **more, "Content-Type": content_type, "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    return {"type": kind, "record_id": record_id, "refers_to": refers_to, "target_uri": source.get("warc-target-uri"), "digest": digest, "record": head.encode() + block}


def derive(record: bytes | None) -> list[dict]:
    """The metadata record of one response, and the conversion record if it holds text; nothing for other or broken records."""
    head, found, block = (record or b"").partition(b"\r\n\r\n")
    version, source_fields = parse_head(head)
    source = dict(source_fields)
    if not found or not version.startswith("WARC/") or source.get("warc-type") != "response":
        return []
    length = source.get("content-length", "")
    block = block[: int(length)] if length.isdecimal() else block
    http_head, _, payload = block.partition(b"\r\n\r\n")
    status, http_fields = parse_head(http_head)
    http = dict(http_fields)
    notes = [("http-status", status), *((f"http-{k}", v) for k, v in http_fields), *((f"source-{k.removeprefix('warc-')}", v) for k, v in source_fields if k not in LINKED), ("payload-digest", sha1_digest(payload))]
    metadata = build_record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in notes).encode(), {})
    text = text_of(http, payload)
    if text is None:
        return [metadata]
    linked = {"WARC-Concurrent-To": metadata["record_id"], "WARC-Source-Payload-Digest": source.get("warc-payload-digest", "")}
    return [metadata, build_record("conversion", source, "text/plain; charset=utf-8", text.encode(), linked)]


def derivatives_of(record: Column) -> Column:
    """Column form of `derive`."""

    @F.arrow_udf(RESULT)
    def compute(records: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(n, pa.string()) for n in ("type", "record_id", "refers_to", "target_uri", "digest")] + [("record", pa.binary())]))
        return pa.array((derive(r.as_py()) for r in records), kind)

    return compute(record)


def derive_records(responses: DataFrame, record: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """One or two rows per response record, the second for its text: the columns `keep`, then type, record_id, refers_to, target_uri, digest and record.

    Requests, other record types, nulls and records without a complete header
    have no derivatives. Repeated responses give repeated rows. Where `keep` has
    a column of the same name, the record's gets an underscore in front.
    """
    kept = responses.select(*keep)
    made = responses.select(*keep, F.explode(derivatives_of(F.col(record))).alias(free_name(kept, "made")))
    fields = made.schema[made.columns[-1]].dataType.fieldNames()
    return made.select(*keep, *[F.col(made.columns[-1])[name].alias(free_name(kept, name)) for name in fields])


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC files, one per partition."""
    records.select(F.col("record").cast("string")).write.text(path, lineSep="\r\n\r\n")
