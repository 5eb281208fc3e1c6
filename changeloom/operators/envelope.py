"""Parse message bodies into change envelopes, and the per-message filters.

A body is a JSON object (the change envelope) with the changed rows in
`data` and their prior values in `old`. Bodies can be null, empty, not UTF-8,
truncated, a bare JSON value or an object whose fields have the wrong JSON
type. The parser never fails a job on such a body: every row gets a `fault`
column that is null when the body is usable and otherwise names the problem,
so a job can split accepted rows from a reject table in one pass.

Two levels of acceptance exist:

* strict (`strict=True`): the body is a JSON object whose es/id/ts are numbers
  or null, isDdl a boolean or null, and data/old arrays of objects or null;
* object (`strict=False`): the body only has to be a JSON object; a field of
  the wrong JSON type then reads as null.

Text after the object makes a body malformed at either level. Numbers keep
their digits: those with a fraction or exponent are quoted before the parse,
which would otherwise round them.

The JSON text is parsed once per row. `from_json` sits under a generator
(`inline`) so the optimizer cannot copy the parse into each pushed-down
filter; downstream filters on table/type run on the parsed columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions import times
from changeloom.schemas import CHECKED_FIELDS, ENVELOPE_FIELDS, ENVELOPE_TYPES, POSITION

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}

NUMBER_FIELDS = ("es", "id", "ts")
# A number with a fraction or exponent where a JSON value can stand, and the same with all that lies before it.
_FRACTION = r"[:\[,]\s*-?[0-9]+[.eE]"
_UP_TO_FRACTION = r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![0-9.eE]))*+)(-?[0-9]++[.eE][0-9.eE+-]*+)"""
# The type map as it is written in the message.
_RAW_TYPES = r"""(?s)"mysqlType"\s*:\s*(\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}|\[(?:[^\[\]"]++|"(?:[^"\\]++|\\.)*+")*+\])"""


def _element_type(fields: Sequence[str] | None) -> str:
    if fields is None:
        return "map<string,string>"
    inner = ", ".join(f"`{f}`: string" for f in fields)
    return f"struct<{inner}>"


def envelope_schema(
    fields: Iterable[str],
    data_fields: Sequence[str] | None = None,
    old_fields: Sequence[str] | None = None,
    text_fields: Sequence[str] = (),
) -> str:
    """DDL of the envelope struct holding `fields` plus the corrupt-record slot.

    With `data_fields` (or `old_fields`) the row images are read as structs of
    just those text fields instead of full text maps, which skips building a
    map for every wide row when a job needs two of its columns.
    """
    parts = []
    for name in fields:
        typ = ENVELOPE_TYPES[name]
        if name in text_fields:
            typ = "string"
        elif name == "data":
            typ = f"array<{_element_type(data_fields)}>"
        elif name == "old":
            typ = f"array<{_element_type(old_fields)}>"
        parts.append(f"`{name}` {typ}")
    parts.append("`_corrupt` string")
    return ", ".join(parts)


def parse_envelopes(
    log: DataFrame,
    fields: Sequence[str] | None = None,
    *,
    strict: bool = True,
    data_fields: Sequence[str] | None = None,
    old_fields: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
    text_fields: Sequence[str] = (),
) -> DataFrame:
    """Add the envelope `fields` as columns, plus `fault` (null when usable).

    `keep` chooses the log columns to carry along (default: all but value).
    `text_fields` are read as their JSON text whatever their type (a number
    gives its digits, a string its content), for jobs that treat a field as
    opaque text.
    Strict parsing always reads the checked fields, because their JSON types
    decide acceptance; object-level parsing reads only what is asked for.
    """
    fields = list(fields) if fields is not None else list(ENVELOPE_FIELDS)
    if keep is None:
        keep = [c for c in log.columns if c != "value"]
    parse_fields = list(dict.fromkeys(fields + (CHECKED_FIELDS if strict else [])))
    schema = envelope_schema(parse_fields, data_fields, old_fields, text_fields)

    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    exact = text
    if (data_fields is None and "data" in fields) or (old_fields is None and "old" in fields):
        exact = F.when(text.rlike(_FRACTION), F.regexp_replace(text, _UP_TO_FRACTION, '$1"$2"')).otherwise(text)
    parsed = F.from_json(F.when(utf8, exact), schema, _PARSE_OPTIONS)
    staged = log.select(
        *keep,
        F.col("value").alias("_value"),
        F.inline(F.array(F.struct(utf8.alias("_utf8"), parsed.alias("_env")))),
    )

    body = F.col("_value").cast("string")
    env = F.col("_env")
    field = lambda f: F.try_variant_get(F.try_parse_json(body), f"$.{f}", "variant")
    is_number = lambda f: F.coalesce(F.schema_of_variant(field(f)).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.lit(False))
    typed_fault = F.lit(None).cast("string")
    if strict:
        found = {f: env[f].isNull() & F.get_json_object(body, f"$.{f}").isNotNull() for f in CHECKED_FIELDS}
        wrong = F.concat_ws(", ", *[F.when(found[f] & ~is_number(f) if f in NUMBER_FIELDS else found[f], F.lit(f)) for f in CHECKED_FIELDS])
        typed_fault = F.when(wrong != "", F.concat(F.lit("wrong JSON type for field(s): "), wrong))
    fault = (
        F.when(F.col("_value").isNull(), F.lit("null body"))
        .when(F.length("_value") == 0, F.lit("empty body"))
        .when(~F.col("_utf8"), F.lit("not valid UTF-8"))
        .when(~F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False)), F.lit("malformed JSON"))
        .when(env.isNotNull() & env["_corrupt"].isNull(), F.lit(None).cast("string"))
        .when(F.try_parse_json(body).isNull(), F.lit("malformed JSON"))
        .when(F.json_object_keys(body).isNull(), F.lit("JSON value is not an object"))
        .otherwise(typed_fault)
    )

    out_cols: list[Column] = []
    for name in fields:
        c = env[name]
        if strict and name in NUMBER_FIELDS and name not in text_fields:
            written = F.when(is_number(name), F.try_variant_get(F.try_parse_json(body), f"$.{name}", "decimal(38,9)").try_cast("bigint"))
            c = F.coalesce(c, F.when(env["_corrupt"].isNotNull(), written))
        elif name == "mysqlType":
            raw = F.regexp_extract(body, _RAW_TYPES, 1)
            c = F.when(F.get_json_object(raw, "$") == c, raw).otherwise(c)
        elif name == "sqlType" and name not in text_fields:
            c = F.transform_values(c, lambda _k, v: v.try_cast("int"))
        out_cols.append(c.alias(name))
    return staged.select(*keep, *out_cols, fault.alias("fault"))


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows whose body passed the parse; drops the fault column."""
    return parsed.where(F.col("fault").isNull()).drop("fault")


def rejected(parsed: DataFrame) -> DataFrame:
    """The reject table: one row per log row whose body failed, with a reason."""
    return parsed.where(F.col("fault").isNotNull()).select(*POSITION, F.col("fault").alias("reason"))


def parse_changelog(log: DataFrame) -> DataFrame:
    """Every strictly well-formed log row as a typed change envelope, repeats included."""
    parsed = parse_envelopes(log, keep=POSITION)
    return accepted(parsed).select(*POSITION, *ENVELOPE_FIELDS)


def quarantine_bad_messages(log: DataFrame) -> DataFrame:
    """One reject row per log row whose body is not a well-formed envelope."""
    return rejected(parse_envelopes(log, keep=POSITION))


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def distinct_messages(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per queue position (plus `extra` keys).

    Replayed deliveries are exact copies, so any copy may stand for the
    message. Call this after filtering and projecting, so the shuffle on the
    position carries only the columns a job needs. When no column holds a map,
    the copies are removed by grouping on every column, which keeps a hash
    aggregate with partial de-duplication before the shuffle; map columns
    cannot be grouped, so then one copy per position is kept instead.
    """
    keys = [*POSITION, *extra]
    if any(_has_map(f.dataType) for f in df.schema.fields if f.name not in keys):
        return df.dropDuplicates(keys)
    return df.distinct()


def object_messages(log: DataFrame, fields: Sequence[str], keep: Sequence[str] = (*POSITION, "born_ts"), any_es: bool = False, **options) -> DataFrame:
    """One row per queue position whose body is a JSON object: `keep` and the envelope `fields`.

    `es` is read whether quoted or not; it is null unless it is an integer
    within the years 1970 to 9999, or any integer with `any_es`.
    """
    parsed = accepted(parse_envelopes(log, fields, strict=False, keep=keep, text_fields=["es"] if "es" in fields else [], **options))
    if "es" in fields:
        text = F.col("es")
        ms = F.when(text.rlike(times.INTEGER_TEXT), text.try_cast("bigint"))
        parsed = parsed.withColumn("es", ms if any_es else F.when(ms.between(0, times.LAST_MS), ms))
    return distinct_messages(parsed)


def filter_table(df: DataFrame, name: str = "out_order") -> DataFrame:
    """Messages of one source table, matched exactly; a null table is dropped."""
    return df.where(F.col("table") == F.lit(name))


def drop_ddl(df: DataFrame) -> DataFrame:
    """Keep data changes only: isDdl true or null (not safe to use) is dropped."""
    return df.where(F.col("isDdl") == F.lit(False))


def filter_change_type(df: DataFrame, types: Sequence[str] = ("INSERT",)) -> DataFrame:
    """Keep messages whose type equals one of `types` exactly (case-sensitive)."""
    return df.where(F.col("type").isin(list(types)))


def filter_has_rows(df: DataFrame) -> DataFrame:
    """Drop messages with no row list; an empty list passes. Adds row_count."""
    return df.where(F.col("data").isNotNull()).withColumn("row_count", F.size("data"))


def explode_rows(df: DataFrame) -> DataFrame:
    """One record per element of data, with its index and the aligned old element.

    `changed_columns` holds the sorted field names of the old element at the
    same index, null when old is null or shorter than data.
    """
    rest = [c for c in df.columns if c not in ("data", "old")]
    exploded = df.select(*rest, "old", F.posexplode("data").alias("pos", "row"))
    prior = F.get(F.col("old"), F.col("pos"))
    return exploded.select(
        *rest,
        "pos",
        "row",
        prior.alias("old_row"),
        F.array_sort(F.map_keys(prior)).alias("changed_columns"),
    )


def project_envelope(df: DataFrame) -> DataFrame:
    """The small tuples jobs key and print: table, database, sql, type and es."""
    return df.select(*POSITION, "table", "database", "sql", "type", "es")


def split_by_table(
    df: DataFrame,
    orders_table: str = "out_order",
    details_table: str = "out_order_details",
) -> DataFrame:
    """Route every message to 'main' and copy order/detail inserts to side routes.

    The side route is the first match of inserts on the order table, then on
    the detail table; isDdl is not checked. Side outputs are rows of the same
    DataFrame tagged by `route`, so one parse feeds all outputs without a
    shuffle.
    """
    insert = F.col("type") == F.lit("INSERT")
    side = F.when(insert & (F.col("table") == F.lit(orders_table)), F.lit("orders")).when(
        insert & (F.col("table") == F.lit(details_table)), F.lit("details")
    )
    routes = F.filter(F.array(F.lit("main"), side), lambda r: r.isNotNull())
    return df.select(*[c for c in df.columns], F.explode(routes).alias("route"))
