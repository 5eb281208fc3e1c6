"""Reading on behalf of a consumer group: start positions, restarts and stored offsets."""

import tempfile

import pytest
from changeloom.schemas import LOG_SCHEMA, POSITION
from changeloom.sources.positions import GroupPositions, starting_offsets
from changeloom.streaming.group_reader import run_group_stream
from tests.builders import LogBuilder, ts
from tests.conftest import rows_of

OFFSETS = "consumer_group string, topic string, queue_id int, next_offset long, updated_at timestamp"
AT = "2026-03-09 00:00:00"


def test_resets(spark):
    log = spark.createDataFrame([("t", q, 10 * q + i, None, None, None, ts(100 * i)) for q in (1, 2) for i in range(5)], LOG_SCHEMA)
    offsets = spark.createDataFrame([("g", "t", 1, 12, ts(0)), ("h", "t", 2, 7, ts(0)), ("n", "t", 1, -1, ts(0)), ("g", "gone", 1, 5, ts(0))], OFFSETS)
    starts = lambda *args: rows_of(starting_offsets(log, offsets, *args))
    assert starts("g") == [("t", 1, 12), ("t", 2, 25)]
    assert starts("n", "earliest") == [("t", 1, 10), ("t", 2, 20)]
    assert starts("g", "timestamp", "1970-01-01 00:03:20") == [("t", 1, 12), ("t", 2, 22)]
    assert starts("x", "timestamp", "1980-01-01 00:00:00") == [("t", 1, 15), ("t", 2, 25)]
    for reset in ("newest", "", "timestamp"):
        with pytest.raises(ValueError):
            starting_offsets(log, offsets, "g", reset)


def test_restart_goes_on_and_failures_move_nothing(spark):
    work = tempfile.mkdtemp(prefix="group-")
    offsets = spark.createDataFrame([("g", "t", 0, 2, ts(0))], OFFSETS)

    def add(*offsets_):
        b = LogBuilder()
        for o in offsets_:
            b.add(b"{}", o, offset=o)
        spark.createDataFrame(b.rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/log")

    def read(deliver=None, stored=offsets):
        write = lambda rows, part: rows.write.mode("overwrite").parquet(f"{work}/out/{part}")
        run_group_stream(spark, f"{work}/log", stored, "g", deliver or write, f"{work}/positions", f"{work}/ckpt", f"{work}/state", available_now=True).awaitTermination()

    def fail(rows, part):
        raise RuntimeError("no room")

    position = lambda: GroupPositions(spark, f"{work}/positions", "g").read().first()["next_offset"]
    add(0, 1, 2, 3, 3)
    with pytest.raises(Exception, match="no room"):
        read(fail)
    assert GroupPositions(spark, f"{work}/positions", "g").read() is None
    read()
    assert position() == 4
    add(3, 4, 5)
    with pytest.raises(Exception, match="no room"):
        read(fail)
    assert position() == 4
    read(stored=spark.createDataFrame([("g", "t", 0, 99, ts(0))], OFFSETS))
    assert position() == 6
    assert [r[2] for r in rows_of(spark.read.parquet(f"{work}/out").select(*POSITION))] == [2, 3, 4, 5]
