"""Large topics and logs are dealt to more tasks."""

import os
import tempfile
from changeloom.schemas import LOG_SCHEMA
from changeloom.streaming import forward
from changeloom.streaming.forward import ForwardJob, read_forwarded
from tests.builders import LogBuilder, envelope

SMALL_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false",
}


def log_of(spark, messages):
    log = LogBuilder()
    for n in range(messages):
        log.add(envelope(data=[{"id": str(n)}]), key=str(n))
    return spark.createDataFrame(log.rows, LOG_SCHEMA)


def test_a_large_topic_is_written_by_several_tasks(spark):
    out = tempfile.mkdtemp(prefix="forward-")
    before = {name: spark.conf.get(name, None) for name in SMALL_TASKS}
    try:
        for name, value in SMALL_TASKS.items():
            spark.conf.set(name, value)
        ForwardJob(spark, f"{out}/out", f"{out}/rejects", f"{out}/ledger", "s").write(log_of(spark, 500), "batch_id=1")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert read_forwarded(spark, f"{out}/out").distinct().count() == 500
    assert sum(name.endswith(".parquet") for name in os.listdir(f"{out}/out/batch_id=1/topic=ods.out_order")) > 1


def test_a_batch_is_forwarded_without_a_cached_copy(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="forward-")
    # Made-up messages, some of them damaged on purpose.
    log = LogBuilder().add(envelope(), key="a").replay_last().add(envelope(table=None, type_=None)).add(None).replay_last().add(b"[1]").add(b"{")
    cached, records = [], forward.forward_records
    monkeypatch.setattr(forward, "forward_records", lambda batch: cached.append(batch.storageLevel.useMemory or batch.storageLevel.useDisk) or records(batch))
    ForwardJob(spark, f"{out}/out", f"{out}/rejects", f"{out}/ledger", "s").write(spark.createDataFrame(log.rows, LOG_SCHEMA), "batch_id=1")
    assert cached == [False]
    assert sorted((r["topic"], r["tag"], bytes(r["key"])) for r in read_forwarded(spark, f"{out}/out").collect()) == [("ods.out_order", "INSERT", b"a"), ("ods.unrouted", "", b"")]
    assert sorted(r["offset"] for r in spark.read.parquet(f"{out}/rejects").collect()) == [2, 3, 4]
