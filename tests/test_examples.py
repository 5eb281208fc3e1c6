"""Worked examples: hourly counts, session join, windows and trailing sums, on made-up logs."""

from changeloom.operators.range_sum import trailing_sums
from tests.builders import LogBuilder, envelope

T = "1556618400000"


def _orders(values):
    return [{"id": str(i), "out_order_code": "X", "input_date": v} for i, v in enumerate(values)]


def hourly_log():
    b = LogBuilder()
    b.add(envelope(data=_orders([T, "1556621999999"])))
    b.add(envelope(data=_orders(["1556618401"])))
    b.add(envelope(data=_orders(["0", "", None])))
    b.add(envelope(data=_orders(["2019-04-30 10:00:00", "155661840000", T])))
    b.add(envelope(data=_orders([T, "2019-04-30"])))
    b.add(envelope(data=_orders(["1556013600000"])))
    b.add(envelope(type_="UPDATE", data=_orders([T])))
    b.add(envelope(table="other", data=_orders([T])))
    b.add(envelope(is_ddl=True, data=_orders([T])))
    b.add(envelope(is_ddl=None, data=_orders([T])))
    b.add(envelope(data=None))
    b.add(envelope(es=None, data=_orders([T, "0"])))
    b.replay_last()
    return b


def join_log():
    b = LogBuilder()

    def order(rows, born):
        data = [{"id": str(i), "out_order_code": c, "order_type": "2", "input_date": T} for c, i in rows]
        b.add(envelope(table="out_order", data=data), born=born)

    def detail(rows, born):
        data = [{"id": str(100 + n), "out_order_code": c, "amount": str(a)} for n, (c, a) in enumerate(rows)]
        b.add(envelope(table="out_order_details", data=data), born=born)

    base = 1556618400
    order([("A", 1)], base)
    detail([("A", 2), ("A", 3)], base + 10)
    detail([("A", 4)], base + 70)
    detail([("A", 9)], base + 200)
    order([("B", 2), ("C", 3)], base)
    detail([("B", 1)], base + 5)
    detail([("C", 7)], base + 6)
    order([("D", 4)], base)
    b.replay_last()
    return b


def window_log():
    b = LogBuilder()
    for table, born, size in [("a", 10, 2), ("a", 11, 3), ("b", 12, 0), ("a", 14, 3), ("a", 14.5, None), ("a", 15, 1)]:
        data = None if size is None else [{"id": str(i)} for i in range(size)]
        b.add(envelope(table=table, data=data), born=born)
    return b


def test_trailing_sum_example(spark):
    picks = spark.createDataFrame(
        [(1556618399999, 100), (1556618400000, 5), (1556621000000, 7), (1556622001000, 11), (None, 3), (1556621000001, None)],
        "t_ms long, amount long",
    )
    now = spark.createDataFrame([(1556622000,)], "now_s long")
    assert trailing_sums(now, picks, bounded=True).first().amount == 12
    assert trailing_sums(now, picks, bounded=False).first().amount == 23
    empty = picks.limit(0)
    assert trailing_sums(now, empty, bounded=True).first().amount == 0
