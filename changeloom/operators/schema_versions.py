"""Give every changed row the columns its table had at the row's time.

A table starts with its declared columns; ALTER TABLE messages in the log add
text columns from their time on. A long log may add very many, so no row
carries the list of them: a row learns the number of its columns from a table
of counts by time, and only fields that aren't declared are looked up by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.operators.envelope import object_messages
from changeloom.operators.typed import cast_text, is_text
from changeloom.schemas import POSITION

QUOTED = r"'(?:[^'\\]++|\\.|'')*+'"
ALTER = r"(?is)^\s*alter\s+table\s"
ADDED = r"(?is)\badd\s+column\s+(?:if\s+not\s+exists\s+)?`([^`]+)`"


TABLE = ["database", "table"]
# Additions are counted per block of this many seconds, and one by one within a block.
BLOCK_S = 600
Declared = dict[str, list[tuple[str, str, bool]]]


def logged_changes(log: DataFrame, declared: Declared) -> DataFrame:
    """(position, time, database, table, sql, pos, row) of every row image and every schema statement of the declared tables."""
    messages = object_messages(log.select(*POSITION, "born_ts", "value"), ["table", "database", "isDdl", "sql", "es", "data"])
    used = messages.where(F.col("table").isin(list(declared)) & F.col("isDdl").isNotNull())
    time = F.coalesce(F.timestamp_millis("es"), "born_ts").alias("time")
    rows = F.when(~F.col("isDdl"), F.col("data"))
    return used.select(*POSITION, time, *TABLE, F.when(F.col("isDdl"), F.col("sql")).alias("sql"), F.posexplode_outer(rows).alias("pos", "row"))


def _names(declared: Declared) -> Column:
    """The declared column names of a row's table."""
    names = F.array().cast("array<string>")
    for table, columns in declared.items():
        names = F.when(F.col("table") == table, F.array(*[F.lit(c) for c, _, _ in columns])).otherwise(names)
    return names


def added_columns(changes: DataFrame, declared: Declared) -> DataFrame:
    """(database, table, name, from) of every column that a statement added."""
    statement = F.regexp_replace("sql", QUOTED, "")
    names = changes.where(statement.rlike(ALTER)).select(*TABLE, "time", F.explode(F.regexp_extract_all(statement, F.lit(ADDED), F.lit(1))).alias("name"))
    return names.where(~F.array_contains(_names(declared), F.col("name"))).groupBy(*TABLE, "name").agg(F.min("time").alias("from"))


def _block(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / BLOCK_S)


def _same(left: str, right: str, columns: list[str]) -> Column:
    """Equal in some columns, of which the database may be null."""
    equal = F.lit(True)
    for c in columns:
        equal = equal & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return equal


def versioned_rows(changes: DataFrame, declared: Declared) -> DataFrame:
    """Every changed row with its image (`row`), the number of columns added until its time, the last such time, and those of its fields.

    `unknown` holds the row's fields that were neither declared nor added by then, `known` those added.
    """
    added = added_columns(changes, declared)
    others = F.coalesce(F.array_except(F.map_keys("row"), _names(declared)), F.array().cast("array<string>"))
    rows = changes.where("pos IS NOT NULL").withColumns({"block": _block("time"), "others": others})
    by_block = added.groupBy(*TABLE, _block("from").alias("block")).agg(F.sort_array(F.collect_list("from")).alias("times"))
    blocks = rows.select(*TABLE, "block").distinct().unionByName(by_block, allowMissingColumns=True).groupBy(*TABLE, "block").agg(F.first("times", ignorenulls=True).alias("times"))
    earlier = Window.partitionBy(*TABLE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocks.select(*TABLE, "block", "times", F.coalesce(F.sum(F.size(F.coalesce("times", F.array().cast("array<timestamp>")))).over(earlier), F.lit(0)).alias("before"), F.max(F.array_max("times")).over(earlier).alias("last"))
    until = F.filter("times", lambda t: t <= F.col("time"))
    place = [*POSITION, "pos"]
    counted = rows.alias("r").join(counts.alias("c"), _same("r", "c", [*TABLE, "block"])).select(
        *place, "r.database", "r.table", "time", "row", "others",
        (F.col("before") + F.coalesce(F.size(until), F.lit(0))).alias("added"), F.coalesce(F.array_max(until), "last").alias("schema_from"),
    )
    fields = rows.select(*place, *TABLE, "time", F.explode("others").alias("name"))
    valid = fields.alias("f").join(added.alias("a"), _same("f", "a", [*TABLE, "name"]) & (F.col("a.from") <= F.col("f.time"))).groupBy(*place).agg(F.collect_set("f.name").alias("known"))
    return counted.join(valid, place, "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>"))).withColumn("unknown", F.array_except("others", "known")).drop("others", "time")


def check_rows(rows: DataFrame, declared: Declared) -> DataFrame:
    """Per versioned row: since when its columns hold, their number, fields that aren't among them and values of a wrong type."""
    value = lambda name: F.try_element_at("row", F.lit(name))
    wrong = [
        F.when((F.col("table") == table) & value(name).isNotNull() & cast_text(value(name), kind).isNull(), F.lit(name))
        for table, columns in declared.items() for name, kind, _ in columns if not is_text(kind)
    ]
    none = F.lit(None).cast("string")
    return rows.select(
        *POSITION, "pos", F.col("table").alias("table_name"), "schema_from", (F.size(_names(declared)) + F.col("added")).cast("int").alias("column_count"),
        F.sort_array("unknown").alias("unknown_fields"), F.sort_array(F.array_except(F.array(none, *wrong), F.array(none))).alias("misfits"),
    )


def typed_by_version(rows: DataFrame, columns: list[tuple[str, str, bool]]) -> DataFrame:
    """Versioned rows of one table as typed columns; `added` maps the text columns added until the row's time to its values."""
    later = F.map_filter("row", lambda name, _: F.array_contains("known", name))
    return rows.select(
        *POSITION, "pos", F.col("database").alias("source_database"),
        F.struct(*[cast_text(F.try_element_at("row", F.lit(c)), kind).alias(c) for c, kind, _ in columns]).alias("row"),
        F.when(F.size("known") > 0, later).alias("added"),
    )
