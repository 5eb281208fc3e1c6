"""Time derivations as Column expressions, independent of the session time zone.

Epoch times become wall-clock `timestamp_ntz` values by arithmetic from the
epoch and are moved between zones with `convert_timezone`, so no result
depends on `spark.sql.session.timeZone`. Instants (`timestamp` columns) come
from `timestamp_millis`, which is zone-free as well.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Largest epoch-ms magnitude read as a time: what a timestamp can hold (microseconds
# in a bigint), less some days of room for zone shifts and window ends.
MAX_EPOCH_MS = 9_223_372_000_000_000

# The last millisecond of the year 9999.
LAST_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zone(zone: Column | str) -> Column:
    return F.lit(zone) if isinstance(zone, str) else zone


def readable_ms(ms: Column | str) -> Column:
    """Epoch milliseconds, or null where they lie outside the range of timestamps."""
    c = _col(ms)
    return F.when(c.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), c)


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_time(ms: Column | str) -> Column:
    """Epoch milliseconds as the UTC wall-clock time (timestamp_ntz)."""
    return F.timestamp_add("MILLISECOND", readable_ms(ms), epoch_ntz())


def local_wall_time(ms: Column | str, zone: Column | str = "UTC") -> Column:
    """Epoch milliseconds as the wall-clock time in `zone` (timestamp_ntz)."""
    return F.convert_timezone(F.lit("UTC"), _zone(zone), utc_wall_time(ms))


def wall_time_to_epoch_ms(wall: Column, zone: Column | str = "UTC") -> Column:
    """Inverse of local_wall_time: a wall-clock time in `zone` to epoch ms."""
    utc = F.convert_timezone(_zone(zone), F.lit("UTC"), wall)
    return F.timestamp_diff("MILLISECOND", epoch_ntz(), utc)


def instant(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (an instant)."""
    return F.timestamp_millis(readable_ms(ms))


def from_micros(micros: int) -> datetime:
    """Epoch microseconds as a Python datetime, for code that works on single rows."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def epoch_ms(ts: Column | str) -> Column:
    """A timestamp (instant) as epoch milliseconds."""
    return F.unix_millis(_col(ts))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-ms time."""
    return F.date_from_unix_date(F.floor(readable_ms(ms) / F.lit(DAY_MS)).try_cast("int"))


def floor_ms(ms: Column | str, unit_ms: int) -> Column:
    """Floor epoch ms to a whole multiple of `unit_ms` (correct for negatives too)."""
    c = readable_ms(ms)
    return c - F.pmod(c, F.lit(unit_ms))


def resolve_time_text(input_date: Column | str, es: Column | str) -> Column:
    """An order row's time text: input_date, or es as text when it is null, '' or '0'."""
    v = _col(input_date)
    return F.when(v.isNull() | v.isin("", "0"), _col(es).cast("string")).otherwise(v)


def is_integer_text(text: Column | str) -> Column:
    """True when the text is an optionally signed run of digits."""
    return _col(text).rlike(INTEGER_TEXT)


def epoch_text_ms(text: Column | str) -> Column:
    """Epoch text to milliseconds by its length: 13 chars ms, 10 chars seconds.

    Any other length, or text that is not an optionally signed integer, gives
    null (so datetime text, 12-digit ms and padded numbers give null).
    """
    t = _col(text)
    n = t.try_cast("bigint")
    length = F.length(t)
    return F.when(is_integer_text(t), F.when(length == 13, n).when(length == 10, n * 1000))


def epoch_hour_ms(text: Column | str) -> Column:
    """Epoch text floored to its UTC hour, in epoch ms (null when unreadable)."""
    return floor_ms(epoch_text_ms(text), HOUR_MS)


def calendar_key(ms: Column | str, zone: Column | str = "UTC", legacy: bool = False) -> list[Column]:
    """Summary key columns (year, month, day, hour) of an epoch-ms time in `zone`.

    The legacy form is what old java.util.Date getters return: years since
    1900, month 0-11 and the day of the week (Sunday 0) in place of the day of
    month.
    """
    wall = local_wall_time(ms, zone)
    if legacy:
        return [
            (F.year(wall) - 1900).alias("year"),
            (F.month(wall) - 1).alias("month"),
            (F.dayofweek(wall) - 1).alias("day"),
            F.hour(wall).alias("hour"),
        ]
    return [
        F.year(wall).alias("year"),
        F.month(wall).alias("month"),
        F.dayofmonth(wall).alias("day"),
        F.hour(wall).alias("hour"),
    ]


def calendar_parts(ms: Column | str, zone: Column | str = "UTC", zero_based_month: bool = False) -> list[Column]:
    """Full year, month (1-12, or 0-11 when zero_based_month), day of month and hour."""
    wall = local_wall_time(ms, zone)
    month = F.month(wall) - 1 if zero_based_month else F.month(wall)
    return [
        F.year(wall).alias("year"),
        month.alias("month"),
        F.dayofmonth(wall).alias("day"),
        F.hour(wall).alias("hour"),
    ]


def hour_key(ms: Column | str, zone: Column | str = "UTC") -> Column:
    """Integer yyyyMMddHH of an epoch-ms time in `zone`; null where it exceeds an integer (from 2148 on)."""
    return F.date_format(local_wall_time(ms, zone), "yyyyMMddHH").try_cast("int")


def day_key(ms: Column | str, zone: Column | str = "UTC") -> Column:
    """Integer yyyyMMdd of an epoch-ms time in `zone`."""
    return F.date_format(local_wall_time(ms, zone), "yyyyMMdd").try_cast("int")


def next_day_start(ms: Column | str, zone: Column | str = "UTC") -> Column:
    """Epoch ms of the local midnight that starts the day after the time's local date."""
    local_date = F.to_date(local_wall_time(ms, zone))
    midnight = F.date_add(local_date, 1).cast("timestamp_ntz")
    return wall_time_to_epoch_ms(midnight, zone)


def format_utc(ms: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch ms rendered in UTC with a datetime pattern."""
    return F.date_format(utc_wall_time(ms), pattern)


def parse_utc_datetime(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as a UTC instant; null when it does not parse."""
    t = F.trim(_col(text))
    parts = [F.substring(t, start, size).try_cast("int") for start, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.try_make_timestamp(*parts, F.lit("UTC")))
