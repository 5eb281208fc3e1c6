"""Per-message and per-row views of the change log.

Each function reads the message log from a folder of tables and returns one
view: decoded bytes, parsed envelopes, filters, exploded rows, routing and
merged feeds. None of them shuffles except where a view is defined per
distinct queue position, which removes replayed copies once, after the rows
are filtered and narrowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions import times
from changeloom.functions.codec import empty_if_null_bytes, utf8_bytes, utf8_text
from changeloom.functions.text import LEFT_LINE, RIGHT_LINE, connect_line, relabel_source
from changeloom.operators import combine, envelope, routing
from changeloom.operators.envelope import accepted, distinct_messages, parse_envelopes
from changeloom.operators.materialize import materialize
from changeloom.schemas import ENVELOPE_FIELDS, LOG_COLUMNS, POSITION
from changeloom.sources.log import read_log, read_table, table_path, tag_filter, topic_scan

EAST = "cdc.wms.east"
WEST = "cdc.wms.west"
TMS = "cdc.tms.main"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "binlog_messages"))


def _objects(spark: SparkSession, tables_dir: str, fields, **kw) -> DataFrame:
    """Log rows whose body is a JSON object, with the requested envelope fields."""
    kw.setdefault("keep", POSITION)
    return accepted(parse_envelopes(_log(spark, tables_dir), fields, strict=False, **kw))


def _envelopes(spark: SparkSession, tables_dir: str, fields, **kw) -> DataFrame:
    """Log rows whose body is a well-formed envelope, with the requested fields."""
    kw.setdefault("keep", POSITION)
    return accepted(parse_envelopes(_log(spark, tables_dir), fields, strict=True, **kw))


# -- bytes and parsing -------------------------------------------------------


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and body bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return _log(spark, tables_dir).select(
        *POSITION, utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text")
    )


def encode_messages(spark: SparkSession, tables_dir: str, key_field: str = "id", value_field: str = "table") -> DataFrame:
    """Two chosen envelope fields as key and body bytes (their text as UTF-8)."""
    fields = list(dict.fromkeys([key_field, value_field]))
    df = _objects(spark, tables_dir, fields, text_fields=fields)
    return df.select(*POSITION, utf8_bytes(key_field).alias("key"), utf8_bytes(value_field).alias("value"))


def parse_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed log row as a typed change envelope, repeats included; the others go to the reject table.

    The parsed log is stored, so that its bodies are read once for both.
    """
    parsed = materialize(parse_envelopes(_log(spark, tables_dir), keep=POSITION), "parsed")
    materialize(envelope.rejected(parsed), "rejects")
    return accepted(parsed).select(*POSITION, *ENVELOPE_FIELDS)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reject table: log rows whose body is not a well-formed envelope, with a reason."""
    return materialize(envelope.quarantine_bad_messages(_log(spark, tables_dir)), "rejects")


# -- filters and projections -------------------------------------------------


def filter_table(spark: SparkSession, tables_dir: str, name: str = "out_order") -> DataFrame:
    """Well-formed messages of one source table (exact name)."""
    df = _envelopes(spark, tables_dir, ["table", "type"])
    return envelope.filter_table(df, name).select(*POSITION, "table", "type")


def drop_ddl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed messages flagged as data changes (isDdl false)."""
    df = _envelopes(spark, tables_dir, ["table", "type", "isDdl"])
    return envelope.drop_ddl(df).select(*POSITION, "table", "type")


def filter_change_type(spark: SparkSession, tables_dir: str, types=("INSERT",)) -> DataFrame:
    """Well-formed messages whose change type is one of `types` (exact)."""
    df = _envelopes(spark, tables_dir, ["table", "type"])
    return envelope.filter_change_type(df, types).select(*POSITION, "table", "type")


def filter_has_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed messages that carry a row list (an empty list passes), with its size."""
    df = _envelopes(spark, tables_dir, ["table", "data"])
    return envelope.filter_has_rows(df).select(*POSITION, "table", "row_count")


def explode_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per changed row: index, table, type, row id and changed columns."""
    df = _envelopes(spark, tables_dir, ["table", "type", "data", "old"], data_fields=["id"])
    return envelope.explode_rows(df).select(
        *POSITION, "pos", "table", "type", F.col("row.id").alias("row_id"), "changed_columns"
    )


def project_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table, database, DDL text, type and binlog time of each well-formed message."""
    df = _envelopes(spark, tables_dir, ["table", "database", "sql", "type", "es"])
    return envelope.project_envelope(df)


def split_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message on route 'main', order and detail inserts copied to side routes."""
    df = _envelopes(spark, tables_dir, ["table", "type"])
    return envelope.split_by_table(df).select(*POSITION, "table", "route")


# -- reading and routing -----------------------------------------------------


def topic_scan_query(spark: SparkSession, tables_dir: str, topic: str = EAST) -> DataFrame:
    """All rows of one topic, unchanged."""
    return topic_scan(_log(spark, tables_dir), topic)


def tag_filter_query(spark: SparkSession, tables_dir: str, expression: str = "out_order || out_order_details") -> DataFrame:
    """Rows whose tag matches the tag expression."""
    return tag_filter(_log(spark, tables_dir), expression)


def replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per queue position; producer retries at other offsets are kept."""
    return distinct_messages(_log(spark, tables_dir).select(*LOG_COLUMNS))


def route_fixed(spark: SparkSession, tables_dir: str, topic: str = "ods.changes", tag: str = "") -> DataFrame:
    """Every message with a body, re-addressed to one fixed topic and tag."""
    log = _log(spark, tables_dir).where(F.col("value").isNotNull())
    return routing.route_fixed(log, topic, tag)


def route_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic from the envelope's table and tag from its type, with defaults."""
    log = _log(spark, tables_dir)
    parsed = accepted(
        parse_envelopes(log, ["table", "type"], strict=False, keep=["key", "value"], text_fields=["table", "type"])
    )
    return routing.route_by_field(parsed, "table", "ods.unrouted", "type", "")


def topic_write_records(log: DataFrame, prefix: str = "archive.") -> DataFrame:
    """Records to re-publish: each message with a body under '<prefix><topic>'."""
    src = log.where(F.col("value").isNotNull())
    return routing.publishable(
        src.select(F.concat(F.lit(prefix), F.col("topic")).alias("topic"), "tag", "key", "value")
    )


def merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows of registered warehouse topics, stamped with the warehouse id."""
    log = _log(spark, tables_dir)
    sources = read_table(spark, tables_dir, "warehouses")
    return combine.stamp_sources(log, sources).select(*POSITION, "warehouse_id", "born_ts")


def union_streams(spark: SparkSession, tables_dir: str, source1: str = EAST, source2: str = TMS) -> DataFrame:
    """Two topics labelled '<source>:<database>', merged, labels renamed to the union label."""
    def feed(topic: str) -> DataFrame:
        log = topic_scan(_log(spark, tables_dir), topic)
        return accepted(parse_envelopes(log, ["database"], strict=False, keep=POSITION))

    merged = combine.union_labelled([(feed(source1), "source1"), (feed(source2), "source2")])
    return merged.select(*POSITION, "label")


def connect_streams(spark: SparkSession, tables_dir: str, left_topic: str = EAST, right_topic: str = WEST) -> DataFrame:
    """Left (table, type) and right (table, es) feeds rendered by their own handlers."""
    def feed(topic: str, fields) -> DataFrame:
        log = topic_scan(_log(spark, tables_dir), topic)
        return accepted(parse_envelopes(log, fields, strict=False, keep=POSITION))

    return combine.connect(
        feed(left_topic, ["table", "type"]),
        feed(right_topic, ["table", "es"]),
        lambda df: df.select(*POSITION, connect_line(LEFT_LINE, F.col("table"), F.col("type")).alias("line")),
        lambda df: df.select(*POSITION, connect_line(RIGHT_LINE, F.col("table"), F.col("es")).alias("line")),
    )


def keyed_connect(spark: SparkSession, tables_dir: str, left_topic: str = EAST, right_topic: str = WEST) -> DataFrame:
    """Per table name: messages on the left topic and on the right topic."""
    log = _log(spark, tables_dir).where(F.col("topic").isin(left_topic, right_topic))
    msgs = distinct_messages(
        accepted(parse_envelopes(log, ["table"], strict=False, keep=POSITION)).where(F.col("table").isNotNull())
    )
    left = msgs.where(F.col("topic") == left_topic).select(F.col("table").alias("table_name"))
    right = msgs.where(F.col("topic") == right_topic).select(F.col("table").alias("table_name"))
    return combine.keyed_connect(left, right, "table_name", "left_messages", "right_messages")


def relabel_source_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's database with the source labels renamed to the union label."""
    df = distinct_messages(_objects(spark, tables_dir, ["database"]))
    return df.select(*POSITION, "database", relabel_source("database").alias("relabeled"))


# -- row images ----------------------------------------------------------------


def message_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: row count, first row's order code and rows sharing that code."""
    df = distinct_messages(_objects(spark, tables_dir, ["data"], data_fields=["out_order_code"]))
    first = F.get(F.col("data"), 0)["out_order_code"]
    matching = F.size(F.filter("data", lambda r: r["out_order_code"] == first))
    return df.select(
        *POSITION,
        F.when(F.col("data").isNotNull(), F.size("data")).alias("row_count"),
        first.alias("first_code"),
        F.when(first.isNotNull(), matching).alias("matching_rows"),
    )


def _order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _objects(spark, tables_dir, ["table", "es", "data"], data_fields=["input_date"])
    msgs = distinct_messages(df.where(F.col("table") == "out_order").select(*POSITION, "es", "data"))
    return msgs.select(*POSITION, "es", F.posexplode("data").alias("pos", "row"))


def resolve_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order row's time text: input_date, or es when it is missing, empty or zero."""
    rows = _order_rows(spark, tables_dir)
    return rows.select(
        *POSITION,
        "pos",
        F.col("row.input_date").alias("input_date"),
        times.resolve_time_text(F.col("row.input_date"), F.col("es")).alias("time_text"),
    )


def epoch_hour_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order row's time text floored to its UTC hour (unit by the text's length)."""
    rows = _order_rows(spark, tables_dir)
    text = times.resolve_time_text(F.col("row.input_date"), F.col("es"))
    return rows.select(
        *POSITION, "pos", text.alias("time_text"), times.instant(times.epoch_hour_ms(text)).alias("hour_start")
    )


def assign_time(spark: SparkSession, tables_dir: str, watermark: str = "6 hours") -> DataFrame:
    """Event time (binlog time) beside the producer's born time, per message."""
    from changeloom.operators.windows import assign_event_time

    log = _log(spark, tables_dir)
    parsed = parse_envelopes(log, ["es"], strict=False, keep=[*POSITION, "born_ts"])
    es = F.when(F.col("fault").isNull(), F.col("es"))
    msgs = distinct_messages(parsed.select(*POSITION, "born_ts", es.alias("es")))
    return assign_event_time(msgs, clock="es", watermark=watermark).select(
        *POSITION, "born_ts", "event_time", "delay_ms"
    )


def ddl_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema changes in the log, per message, with their statement text."""
    df = _objects(spark, tables_dir, ["isDdl", "database", "table", "type", "es", "sql"])
    ddl = distinct_messages(df.where(F.col("isDdl") == F.lit(True)).drop("isDdl"))
    return ddl.select(
        *POSITION, "database", F.col("table").alias("table_name"), "type",
        times.instant("es").alias("es_time"), "sql",
    )


def row_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new status of each order row changed by an update message."""
    df = _objects(
        spark, tables_dir, ["table", "type", "es", "data", "old"], data_fields=["id", "status"]
    )
    msgs = distinct_messages(
        df.where((F.col("table") == "out_order") & (F.col("type") == "UPDATE")).select(*POSITION, "es", "data", "old")
    )
    rows = msgs.select(*POSITION, "es", "old", F.posexplode("data").alias("pos", "row"))
    prior = F.get(F.col("old"), F.col("pos"))
    rid = F.col("row.id")
    return rows.where(F.map_contains_key(prior, F.lit("status"))).select(
        *POSITION,
        "pos",
        F.when(times.is_integer_text(rid), rid.try_cast("bigint")).alias("row_id"),
        prior["status"].alias("old_status"),
        F.col("row.status").alias("new_status"),
        times.instant("es").alias("es_time"),
    )


def column_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each column of each table changes, from update messages' prior values."""
    df = _objects(spark, tables_dir, ["table", "type", "data", "old"], data_fields=["id"])
    msgs = distinct_messages(
        df.where((F.col("type") == "UPDATE") & F.col("table").isNotNull()).select(*POSITION, "table", "data", "old")
    )
    aligned = F.slice(F.col("old"), 1, F.size("data"))
    cols = msgs.select("table", F.explode(aligned).alias("prior")).select(
        "table", F.explode(F.map_keys("prior")).alias("column_name")
    )
    return cols.groupBy(F.col("table").alias("table_name"), "column_name").agg(F.count(F.lit(1)).alias("changes"))
