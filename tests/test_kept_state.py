"""State that jobs keep from batch to batch: mirrors in buckets, net changes and tables made of parts."""

import os
import random
import tempfile

from pyspark.sql import functions as F
from changeloom.sources.log import read_log
from changeloom.streaming.net_changes import fold_changes, read_net_changes, reduce_changes, run_net_changes_stream
from tests import plain
from tests.conftest import rows_of


def changes_by_definition(tables_dir):
    found = {}
    for m in plain.messages(tables_dir):
        b, es = m["body"], m["es"]
        if b.get("table") is not None and b.get("isDdl") is False and b.get("type") in ("INSERT", "UPDATE", "DELETE") and es is not None:
            for pos, row in enumerate(b.get("data") or []):
                if row.get("id") is not None:
                    found.setdefault((b["table"], row["id"], es // 3_600_000 * 3_600_000_000), []).append((es, m["born"], *m["at"], pos, b["type"]))
    return {k: sorted(v) for k, v in found.items()}


def test_net_changes_of_a_stream(spark, odd):
    work = tempfile.mkdtemp(prefix="net-")
    log, r = read_log(spark, f"{odd}/binlog_messages.parquet"), random.Random(1)
    args = (spark, f"{work}/log", f"{work}/out", f"{work}/ckpt", f"{work}/state", f"{work}/changes")
    for i in r.sample(range(4), 4):
        log.where(F.pmod(F.xxhash64("offset", "queue_id"), F.lit(4)) == i).coalesce(1).write.mode("append").parquet(f"{work}/log")
        if i % 2:
            run_net_changes_stream(*args, available_now=True, max_files_per_trigger=1).awaitTermination()
    log.where("queue_id = 1").coalesce(1).write.mode("append").parquet(f"{work}/log")
    run_net_changes_stream(*args, available_now=True, max_files_per_trigger=1).awaitTermination()
    expected, whole = {}, changes_by_definition(odd)
    for key, changes in whole.items():
        created, gone = changes[0][-1] == "INSERT", changes[-1][-1] == "DELETE"
        if not (created and gone):
            expected[key] = ("DELETE" if gone else "INSERT" if created else "UPDATE", len(changes), *changes[-1][2:-1])
    found = read_net_changes(spark, f"{work}/out").withColumn("hour_start", F.unix_micros("hour_start")).collect()
    assert {tuple(x[:3]): tuple(x[3:]) for x in found} == expected and len(found) == len(expected)

    count = lambda state, row: {"n": state["n"] + 1, "types": state["types"] + row["type"][0]}
    folded = fold_changes(spark, f"{work}/changes", {"n": 0, "types": ""}, count, "n int, types string").withColumn("hour_start", F.unix_micros("hour_start"))
    assert {tuple(x[:3]): tuple(x[3:]) for x in folded.collect()} == {k: (len(v), "".join(c[-1][0] for c in v)) for k, v in whole.items()}
    earliest = reduce_changes(spark, f"{work}/changes", lambda first, _: {k: first[k] for k in ("offset", "type")}).withColumn("hour_start", F.unix_micros("hour_start"))
    assert {(x["table_name"], x["row_id"], x["hour_start"]): (x["offset"], x["type"]) for x in earliest.collect()} == {k: (v[0][4], v[0][-1]) for k, v in whole.items()}
