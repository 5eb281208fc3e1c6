"""How the shape of the log's messages and of its tables changes over time."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.operators.envelope import accepted, parse_envelopes
from changeloom.operators.materialize import materialize
from changeloom.operators.schema_versions import check_rows, logged_changes, typed_by_version, versioned_rows
from changeloom.operators.typed import declared_columns, declared_tables
from changeloom.schemas import POSITION
from changeloom.session import shared_work_dir
from changeloom.sources.log import read_log, read_table, table_path


def rows_by_schema_version(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every changed row against its table's columns at its time; each table's rows are written typed by them."""
    registry = read_table(spark, tables_dir, "table_columns")
    declared = {table: declared_columns(registry, table) for table in declared_tables(registry)}
    changes = materialize(logged_changes(read_log(spark, table_path(tables_dir, "binlog_messages")), declared), "logged-changes")
    rows = materialize(versioned_rows(changes, declared), "versioned-rows")
    out_dir = out_dir or shared_work_dir(spark, "typed")
    for table, columns in declared.items():
        typed_by_version(rows.where(F.col("table") == table), columns).write.parquet(f"{out_dir}/{table}")
    return check_rows(rows, declared)


KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


def shape_of(value: object, path: str = "") -> set[tuple[str, str]]:
    """Every path below a JSON value with the kind of what stands there; nulls have none."""
    found, open_values = set(), [[(path, value)]]
    while open_values:
        for at, item in open_values.pop():
            if item is None:
                continue
            kind = KINDS[type(item)]
            if at:
                found.add((at, kind))
            if kind == "object":
                start = f"{at}." if at else ""
                open_values.append([(start + k, v) for k, v in item.items()])
            elif kind == "array":
                open_values.append([(f"{at}[]", v) for v in item])
    return found


def _shapes(bodies: pa.Array) -> pa.Array:
    # Whole numbers are read as floats, as Python refuses very long integers.
    read = json.JSONDecoder(parse_int=float).decode
    # Most messages share their shape with others, so each shape is built once and then repeated.
    numbers: dict[frozenset, int] = {}
    number_of = [numbers.setdefault(frozenset(shape_of(read(b.as_py()))), len(numbers)) for b in bodies]
    kind = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string())]))
    return pa.array([[{"path": p, "kind": k} for p, k in sorted(shape)] for shape in numbers], kind).take(pa.array(number_of, pa.int64()))


def message_shape_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of each table's messages per day, and which of them are new or lost since the table's previous day.

    JSON of any depth is beyond Spark's own functions, so the paths of a
    message are listed by a function over Arrow batches.
    """
    log = read_log(spark, table_path(tables_dir, "binlog_messages"))
    # A table name has to be a string, so its JSON text starts with a quote.
    parsed = accepted(parse_envelopes(log, ["table"], strict=False, keep=[*POSITION, "born_ts", "value"])).where("table IS NOT NULL")
    named = parsed.where(F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col("value").cast("string")), "$.table", "variant")) == "STRING")
    shape = F.arrow_udf(_shapes, "array<struct<path:string,kind:string>>")(F.col("value").cast("string"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("born_ts") / 86_400).cast("int"))
    first = F.struct("born_ts", *POSITION)
    # Few messages have a shape of their own, so shapes stand for the messages' bodies from here on.
    shaped = materialize(named.select(F.col("table").alias("table_name"), day.alias("day"), "born_ts", *POSITION, shape.alias("fields")).withColumn("shape", F.unhex(F.sha2(F.to_json("fields"), 256))), "shaped-messages")
    shapes = shaped.select("shape", "fields").distinct()
    # Replays are exact copies, so they are counted by their places.
    counts = shaped.drop("fields").distinct().groupBy("table_name", "day", "shape").agg(F.count("*").alias("messages"), F.min(first).alias("first"))
    fields = counts.join(shapes, "shape").select("table_name", "day", "messages", "first", F.inline("fields"))
    found = materialize(fields.groupBy("table_name", "day", "path", "kind").agg(F.sum("messages").alias("messages"), F.min("first").alias("first")), "message-shapes")
    days = found.select("table_name", "day").distinct()
    by_table = Window.partitionBy("table_name").orderBy("day")
    days = days.select("table_name", "day", F.lead("day").over(by_table).alias("next"), F.lag("day").over(by_table).isNotNull().alias("follows"))
    before = found.join(days, ["table_name", "day"]).where("next IS NOT NULL").select("table_name", F.col("next").alias("day"), "path", "kind", F.lit(True).alias("was"))
    both = found.join(before, ["table_name", "day", "path", "kind"], "full").join(days.select("table_name", "day", "follows"), ["table_name", "day"])
    change = F.when(F.col("messages").isNull(), "lost").when(F.col("was").isNull() & F.col("follows"), "new")
    return both.select("table_name", "day", "path", "kind", F.coalesce("messages", F.lit(0)).alias("messages"), change.alias("change"), *[F.col(f"first.{c}").alias(c) for c in POSITION])
