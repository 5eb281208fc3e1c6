"""Fold each key's rows in order with the caller's own step.

Rows are sorted by key and order within their partitions and read in batches,
so a fold keeps one state per task however many rows a key has. A fold whose
states can be merged is also split over buckets of the order, which spreads a
key that holds much of the data over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

State = dict | None


def ordered_fold(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: State,
    step: Callable[[State, dict], dict],
    state_schema: str | T.StructType,
    merge: Callable[[dict, dict], dict] | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """One row per key: the keys and the state after `step(state, row)` over its rows in `order`.

    `step` returns the new state, a dict with the fields of `state_schema`,
    and leaves the old one as it is. With `merge(earlier, later)`, rows are
    first folded per key and `bucket`, which must rise with the order.
    """
    if merge is not None:
        parts = ordered_fold(rows.withColumn("_bucket", bucket), [*keys, "_bucket"], order, start, step, state_schema)
        return ordered_reduce(parts, keys, ["_bucket"], merge).drop("_bucket")
    fields = T.StructType.fromDDL(state_schema) if isinstance(state_schema, str) else state_schema
    schema = T.StructType([rows.schema[k] for k in keys] + fields.fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        key, state = None, start
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                here = tuple(row[k] for k in keys)
                if here != key:
                    if key is not None:
                        done.append({**state, **dict(zip(keys, key))})
                    key, state = here, start
                state = step(state, row)
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if key is not None:
            yield pa.RecordBatch.from_pylist([{**state, **dict(zip(keys, key))}], schema=arrow)

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def ordered_reduce(rows: DataFrame, keys: Sequence[str], order: Sequence[str], step: Callable[[dict, dict], dict]) -> DataFrame:
    """One row per key: its rows in `order`, brought down to one by `step(earlier, later)`."""
    rest = T.StructType([f for f in rows.schema.fields if f.name not in keys])

    def keep(kept: State, row: dict) -> dict:
        return row if kept is None else {**row, **step(kept, row)}

    return ordered_fold(rows, keys, order, None, keep, rest)
