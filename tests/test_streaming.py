"""Continuous jobs: several micro-batches, restarts, replays and redelivered batches."""

import os
import tempfile

from pyspark.sql import functions as F
from changeloom.schemas import LOG_COLUMNS
from changeloom.sources.log import read_log
from changeloom.streaming.forward import read_forwarded, run_forward_stream
from tests.conftest import rows_of


def _split_log(spark, tables_dir, folder, parts=4):
    """Write the log as several files, each a slice of born time, plus a file of replayed rows."""
    log = read_log(spark, f"{tables_dir}/binlog_messages.parquet").select(*LOG_COLUMNS)
    lo, hi = log.select(F.min(F.unix_micros("born_ts")), F.max(F.unix_micros("born_ts"))).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = log.where((F.unix_micros("born_ts") >= lo + i * step) & (F.unix_micros("born_ts") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)
    # Redeliver the first slice again as a later file: every position in it is a replay.
    log.where(F.unix_micros("born_ts") < lo + step).coalesce(1).write.mode("append").parquet(folder)


def test_forward_stream_writes_each_position_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="forward-")
    _split_log(spark, sf001, f"{work}/log")
    args = (spark, f"{work}/log", f"{work}/out", f"{work}/rejects", f"{work}/ckpt", f"{work}/state")
    run_forward_stream(*args, available_now=True, max_files_per_trigger=1).awaitTermination()
    run_forward_stream(*args, available_now=True, max_files_per_trigger=1).awaitTermination()
    out = read_forwarded(spark, f"{work}/out")
    from changeloom.streaming.forward import forward_records

    expected, _ = forward_records(read_log(spark, f"{sf001}/binlog_messages.parquet"))
    assert rows_of(out) == rows_of(expected)
    assert {r.topic.split(".")[0] for r in out.select("topic").distinct().collect()} == {"ods"}
    assert os.path.isdir(f"{work}/rejects")
