"""The session join on a live stream: any split, restarts, replays, late rows and very long sessions. All messages are made up."""

import random
import tempfile

import pytest

from changeloom.schemas import LOG_SCHEMA
from changeloom.streaming.order_stream import run_session_stream
from tests.builders import LogBuilder, envelope, ts
from tests.conftest import rows_of

END = 10_000_000.0


def write_files(spark, folder, rows, files):
    """Rows dealt to `files` files in any order; later files hold the end marker."""
    for i in range(files):
        spark.createDataFrame(rows[i::files] or rows[:1], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, work, **options):
    args = (spark, f"{work}/log", f"{work}/out", f"{work}/late", f"{work}/ckpt")
    run_session_stream(*args, available_now=True, max_files_per_trigger=1, **{"lateness": "90 days", **options}).awaitTermination()


def small_log(r):
    b = LogBuilder()
    for i in range(160):
        code, born = f"C{r.randrange(9)}", r.randrange(0, 3000) + r.choice([0, 0.5])
        if r.random() < 0.4:
            data = [{"id": str(i), "out_order_code": code, "order_type": r.choice(["1", None]), "input_date": "1556622000000"}]
            b.add(envelope("out_order", data=data), born)
        else:
            data = [{"id": str(1000 + 2 * i + k), "out_order_code": code, "amount": r.choice(["3", None, "x"])} for k in range(2)]
            b.add(envelope("out_order_details", data=data), born)
    return b.rows


def pairs_by_definition(rows):
    import json

    elements = {}
    for topic, queue, offset, _, _, value, born in rows:
        body = json.loads(value)
        for pos, row in enumerate(body["data"]):
            elements[topic, queue, offset, pos] = (row["out_order_code"], born, body["table"] == "out_order", int(row["id"]))
    found = []
    for code in {e[0] for e in elements.values()}:
        session = []
        for e in [*sorted(e[1:] for e in elements.values() if e[0] == code), None]:
            if session and (e is None or (e[0] - session[-1][0]).total_seconds() > 60):
                found += [(code, session[0][0], a[2], b[2]) for a in session if a[1] for b in session if not b[1]]
                session = []
            session.append(e)
    return sorted(found, key=repr)


@pytest.mark.parametrize("files", [1, 5, 20])
def test_every_pair_comes_out_once(spark, files):
    work = tempfile.mkdtemp(prefix="pairs-")
    rows = small_log(random.Random(files))
    expected = pairs_by_definition(rows)
    replayed = rows + rows[::7]
    write_files(spark, f"{work}/log", replayed[:100], max(1, files // 2))
    run(spark, work, pairs=True)
    # The stream is stopped here, goes on with the rest, and ends with a marker that closes every session.
    write_files(spark, f"{work}/log", replayed[100:], max(1, files // 2))
    run(spark, work, pairs=True)
    write_files(spark, f"{work}/log", [("end", 0, 0, None, None, None, ts(END))], 1)
    run(spark, work, pairs=True)
    found = spark.read.parquet(f"{work}/out").drop("batch_id")
    assert sorted(((r[0], r[1].astimezone(ts(0).tzinfo), *r[2:]) for r in found.collect()), key=repr) == expected
    assert spark.read.parquet(f"{work}/late").count() == 0


def test_rows_behind_the_watermark_are_listed(spark):
    work = tempfile.mkdtemp(prefix="late-")
    order = lambda i, born: LogBuilder(queue_id=i).add(envelope("out_order", data=[{"id": str(i), "out_order_code": "A"}]), born).rows
    for rows in (order(1, 0) + order(2, 5000), order(3, 5001), order(4, 10)):
        write_files(spark, f"{work}/log", rows, 1)
        run(spark, work, lateness="1 minute")
    assert rows_of(spark.read.parquet(f"{work}/late").drop("batch_id")) == [("t", 4, 0, 0)]


def test_a_session_of_very_many_orders(spark):
    work = tempfile.mkdtemp(prefix="long-")
    b = LogBuilder()
    for m in range(100):
        b.add(envelope("out_order", data=[{"id": str(1000 * m + i), "out_order_code": "HOT", "order_type": "1"} for i in range(1000)]), m)
    b.add(envelope("out_order_details", data=[{"id": "1", "out_order_code": "HOT", "amount": "5"}]), 50)
    write_files(spark, f"{work}/log", b.rows, 2)
    write_files(spark, f"{work}/log", [("end", 0, 0, None, None, None, ts(END))], 1)
    run(spark, work)
    found = spark.read.parquet(f"{work}/out")
    assert found.select("out_order_id").distinct().count() == found.where("detail_num = 1 AND sku_piece_num = 5").count() == 100_000


def test_codes_share_state(spark):
    work = tempfile.mkdtemp(prefix="codes-")
    codes = 5000
    b = LogBuilder()
    for table in ("out_order", "out_order_details"):
        b.add(envelope(table, data=[{"id": str(i), "out_order_code": f"C{i}", "amount": "2"} for i in range(codes)]), 0)
    write_files(spark, f"{work}/log", b.rows, 1)
    query = run_session_stream(spark, f"{work}/log", f"{work}/out", f"{work}/late", f"{work}/ckpt", lateness="1 day", available_now=True)
    query.awaitTermination()
    # An entry and a timer per code would make more state rows than codes.
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) < codes
    write_files(spark, f"{work}/log", [("end", 0, 0, None, None, None, ts(END))], 1)
    run(spark, work, lateness="1 day")
    found = spark.read.parquet(f"{work}/out")
    assert found.select("out_order_id").distinct().count() == found.where("detail_num = 1 AND sku_piece_num = 2").count() == codes
