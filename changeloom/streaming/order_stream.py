"""The order-to-detail session join on the log read as a stream.

Orders and details of one code form sessions of born time with a 60-second
gap. Open rows are kept in state; an event-time timer at a session's possible
end joins the session and gives its rows out once. Rows arrive in any order,
and a replayed queue position counts once. A row that arrives behind the
watermark, when its session may already be out, is not dropped: it comes out
marked as late, with its place in the log.

A log has very many codes with a few rows each, and every call to the state
has a price. So codes share state in a fixed number of groups: a micro-batch
adds its rows to a group in a few large entries, and one timer looks after all
sessions of the group that are over.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from changeloom.functions import times
from changeloom.operators.envelope import accepted, parse_envelopes
from changeloom.plans.order_details import DETAIL_FIELDS, DETAIL_TABLE, GAP_MICROS, ORDER_FIELDS, ORDER_TABLE
from changeloom.schemas import POSITION
from changeloom.sources.log import read_log

PLACE = [*POSITION, "pos"]
LATE = "late struct<topic:string,queue_id:int,offset:long,pos:int>"
TOTALS = "out_order_id long, session_start timestamp, hour int, order_type int, detail_num long, sku_piece_num long"
PAIRS = "out_order_code string, session_start timestamp, out_order_id long, detail_id long"
# Groups that codes share state in, and the most rows that one entry of a group starts with.
# A stream can only go on from a checkpoint written with the same number of groups.
CODE_GROUPS = 1024
ENTRY_ROWS = 10_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _integer(c):
    return F.when(times.is_integer_text(F.trim(c)), F.trim(c).try_cast("bigint"))


def session_rows_stream(log: DataFrame, lateness: str) -> DataFrame:
    """Order and detail rows of a log stream: the group of their code, and as JSON the fields that sessions are joined by."""
    read = sorted(set(ORDER_FIELDS) | set(DETAIL_FIELDS))
    # The watermark is declared on the raw log, so that every delivered row advances it.
    log = log.withWatermark("born_ts", lateness)
    parsed = accepted(parse_envelopes(log, ["table", "type", "es", "data"], strict=False, data_fields=read, keep=[*POSITION, "born_ts"], text_fields=["es"]))
    msgs = parsed.where((F.col("type") == "INSERT") & F.col("table").isin(ORDER_TABLE, DETAIL_TABLE))
    rows = msgs.select(*POSITION, F.unix_micros("born_ts").alias("t"), "table", "es", F.posexplode("data").alias("pos", "row")).where(F.col("row.out_order_code").isNotNull())
    hour_ms = times.epoch_text_ms(times.resolve_time_text(F.col("row.input_date"), _integer(F.col("es"))))
    fields = F.struct(
        F.col("row.out_order_code").alias("code"), "t", (F.col("table") == ORDER_TABLE).alias("is_order"), _integer(F.col("row.id")).alias("id"),
        times.hour_key(hour_ms).alias("hour"), F.col("row.order_type").try_cast("int").alias("order_type"), _integer(F.col("row.amount")).alias("amount"), *PLACE,
    )
    # Spark hands rows to Python cell by cell, so one text costs a fraction of ten columns.
    return rows.select(
        F.pmod(F.xxhash64("row.out_order_code"), F.lit(CODE_GROUPS)).alias("code_group"), F.to_json(fields, {"ignoreNullFields": "false"}).alias("fields"),
    )


kept_fields = itemgetter("code", "t", "is_order", "id", "hour", "order_type", "amount", *PLACE)
# The same fields of a kept row, by position.
time_of, code_and_time, place_of, time_and_place = itemgetter(1), itemgetter(0, 1), itemgetter(7, 8, 9, 10), itemgetter(1, 7, 8, 9, 10)


class SessionJoin(StatefulProcessor):
    """Collects the rows of a group of codes and joins every session once it is over."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Entries are named by the time and place of their earliest row. Their rows are pickled, as typed ones cost several times the join.
        self.open = handle.getMapState("open", "t long, topic string, queue_id int, offset long, pos int", "rows binary")
        self.looked_at = set()

    def joined(self, code: str, start: int, rows: list[tuple]) -> Iterator[tuple]:
        """Results of one whole session, without the column `late`."""
        raise NotImplementedError

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        fresh = []
        for _, text in rows:
            row = json.loads(text)
            if row["t"] < watermark:
                yield self.late(row)
            else:
                fresh.append(kept_fields(row))
        if fresh:
            self.keep(fresh)
            self.wake(min(map(time_of, fresh)))

    def keep(self, rows: list[tuple]) -> None:
        """Add rows to the state, in entries that follow each other in time."""
        rows.sort(key=time_and_place)
        for i in range(0, len(rows), ENTRY_ROWS):
            part = rows[i : i + ENTRY_ROWS]
            entry = time_and_place(part[0])
            # A replayed row may have started an entry before.
            if self.open.containsKey(entry):
                part += self.rows_of(entry)
            self.open.updateValue(entry, (pickle.dumps(part),))

    def rows_of(self, entry: tuple) -> list[tuple]:
        return pickle.loads(self.open.getValue(entry)[0])

    def wake(self, last: int) -> None:
        """Look again when no row in time can join a session that ends at `last`."""
        self.handle.registerTimer((last + GAP_MICROS) // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        # One look serves all timers of a group that run out in the same micro-batch.
        if key in self.looked_at:
            return
        self.looked_at.add(key)
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        names = [tuple(name) for name in self.open.keys()]
        # Sessions that are over lie before the watermark, so later entries needn't be read.
        entries = {name: self.rows_of(name) for name in names if name[0] < watermark}
        ends = [name[0] for name in names if name[0] >= watermark]
        rows = {place_of(row): row for batch in entries.values() for row in batch}
        ordered = sorted(rows.values(), key=code_and_time)
        session, waiting = [], set()
        for row, after in zip(ordered, [*ordered[1:], None]):
            session.append(row)
            if after is None or after[0] != row[0] or after[1] - row[1] > GAP_MICROS:
                if row[1] + GAP_MICROS < watermark:
                    yield from (Row(**dict(zip(self.columns, result)), late=None) for result in self.joined(row[0], session[0][1], session))
                else:
                    waiting.update(map(place_of, session))
                    ends.append(row[1])
                session = []
        left = []
        for name, batch in entries.items():
            stay = [row for row in batch if place_of(row) in waiting] if waiting else []
            # Entries whose sessions all go on are left as they are.
            if len(stay) < len(batch):
                self.open.removeKey(name)
                left += stay
        self.keep(left)
        if ends:
            self.wake(min(ends))

    def late(self, row: dict) -> Row:
        return Row(**dict.fromkeys(self.columns), late=Row(**{f: row[f] for f in PLACE}))

    def close(self) -> None:
        pass


class SessionTotals(SessionJoin):
    """Per order id of a session with details: hour, type, number of lines and pieces."""

    columns = ("out_order_id", "session_start", "hour", "order_type", "detail_num", "sku_piece_num")

    def joined(self, code, start, rows):
        orders, lines, pieces = {}, 0, 0
        for _, _, is_order, number, hour, order_type, amount, *_ in rows:
            if not is_order:
                lines, pieces = lines + 1, pieces + (amount or 0)
            elif number is not None:
                known = orders.get(number, (None, None))
                orders[number] = tuple(max((v for v in pair if v is not None), default=None) for pair in zip(known, (hour, order_type)))
        if lines:
            for number, (hour, order_type) in orders.items():
                yield number, times.from_micros(start), hour, order_type, lines, pieces


class SessionPairs(SessionJoin):
    """Every pair of an order row and a detail row of a session."""

    columns = ("out_order_code", "session_start", "out_order_id", "detail_id")

    def joined(self, code, start, rows):
        details = [row[3] for row in rows if not row[2]]
        for row in rows:
            if row[2]:
                yield from ((code, times.from_micros(start), row[3], detail) for detail in details)


def run_session_stream(
    spark,
    log_path: str,
    out_path: str,
    late_path: str,
    checkpoint_path: str,
    lateness: str,
    pairs: bool = False,
    available_now: bool = False,
    trigger_seconds: int = 3,
    max_files_per_trigger: int | None = None,
):
    """Start the session join; each closed session's totals (or pairs) are appended once to `out_path`.

    Each micro-batch's results go to partition batch_id=N, so a redelivered
    batch rewrites its own rows instead of appending them again. `lateness`
    is how far rows may lie behind the newest one already read; the places of
    rows further behind go to `late_path`.
    """
    processor, schema = (SessionPairs(), PAIRS) if pairs else (SessionTotals(), TOTALS)
    rows = session_rows_stream(read_log(spark, log_path, streaming=True, max_files_per_trigger=max_files_per_trigger), lateness)
    joined = rows.groupBy("code_group").transformWithState(statefulProcessor=processor, outputStructType=f"{schema}, {LATE}", outputMode="Append", timeMode="EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where("late IS NULL").drop("late").write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")
            batch.where("late IS NOT NULL").select("late.*").write.mode("overwrite").parquet(f"{late_path.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = joined.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    before = spark.conf.get(STATE_STORE)
    # Timers and map state need this store; a query keeps the settings it starts with.
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
