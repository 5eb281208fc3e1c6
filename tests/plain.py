"""The tables in plain Python, for comparisons with what the jobs return."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def micros(t: datetime) -> int:
    return (t.replace(tzinfo=t.tzinfo or timezone.utc) - EPOCH) // timedelta(microseconds=1)


def time_of(ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def parsed(value: bytes | None) -> dict | None:
    """A body's JSON object, or None if it holds none."""
    try:
        found = json.loads((value or b"").decode("utf-8"))
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def es_of(body: dict) -> int | None:
    """Binlog time, quoted or not, within the years 1970 to 9999."""
    es = body.get("es")
    if isinstance(es, str):
        es = int(es) if es.lstrip("+-").isdecimal() and es.isascii() else None
    return es if isinstance(es, int) and not isinstance(es, bool) and 0 <= es <= 253_402_300_799_999 else None


def messages(tables_dir: str) -> list[dict]:
    """One entry per queue position whose body is a JSON object: position, born (micros), body and es."""
    found = {}
    for r in rows(tables_dir, "binlog_messages"):
        body = parsed(r["value"])
        if body is not None:
            found[r["topic"], r["queue_id"], r["offset"]] = {"born": micros(r["born_ts"]), "body": body, "es": es_of(body)}
    return [{"at": at, **m} for at, m in sorted(found.items())]
