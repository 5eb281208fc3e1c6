"""Build small made-up message logs and tables for tests.

Every message body built here is invented for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from changeloom.schemas import LOG_SCHEMA

HOURLY_COLUMNS = "id bigint, year int, month int, day int, hour int, input_order_count int"


def ts(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def body(**fields) -> bytes:
    return json.dumps(fields).encode()


def envelope(table="out_order", type_="INSERT", data=None, es=1556622000000, is_ddl=False, **more) -> bytes:
    fields = {"data": data, "database": "shop", "es": es, "id": 1, "isDdl": is_ddl, "table": table,
              "ts": 0, "type": type_, "sql": ""}
    fields.update(more)
    return json.dumps(fields).encode()


class LogBuilder:
    """Accumulates log rows with rising offsets on one queue."""

    def __init__(self, topic: str = "t", queue_id: int = 0):
        self.topic = topic
        self.queue_id = queue_id
        self.rows: list[tuple] = []
        self.offset = 0

    def add(self, value, born: float = 0.0, key=None, tag=None, topic=None, queue_id=None, offset=None):
        off = self.offset if offset is None else offset
        self.offset = max(self.offset, off) + 1
        self.rows.append((topic or self.topic, self.queue_id if queue_id is None else queue_id, off, tag,
                          key.encode() if isinstance(key, str) else key, value, ts(born)))
        return self

    def replay_last(self):
        self.rows.append(self.rows[-1])
        return self


def tables_folder(spark, log_rows, hourly_rows=(), **others) -> str:
    """Write a log (and optional tables) as Parquet tables into a new folder."""
    folder = tempfile.mkdtemp(prefix="changeloom-t-")
    spark.createDataFrame(log_rows, LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "binlog_messages.parquet"))
    spark.createDataFrame(list(hourly_rows), HOURLY_COLUMNS).coalesce(1).write.parquet(
        os.path.join(folder, "order_hour_counts.parquet")
    )
    for name, (rows, schema) in others.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
