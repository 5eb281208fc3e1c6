import pytest
from pyspark.sql import functions as F

from changeloom.functions import times

T = 1577833200000


@pytest.fixture()
def other_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "zone,hour_key,day_key,parts,next_day",
    [
        ("UTC", 2019123123, 20191231, (2019, 11, 31, 23), 1577836800000),
        ("Asia/Shanghai", 2020010107, 20200101, (2020, 0, 1, 7), 1577894400000),
    ],
)
def test_calendar_keys(spark, other_zone, zone, hour_key, day_key, parts, next_day):
    df = spark.range(1).select(F.lit(T).alias("ms"))
    row = df.select(
        times.hour_key("ms", zone).alias("h"),
        times.day_key("ms", zone).alias("d"),
        *times.calendar_parts("ms", zone, zero_based_month=True),
        times.next_day_start("ms", zone).alias("n"),
    ).first()
    assert (row.h, row.d, (row.year, row.month, row.day, row.hour), row.n) == (hour_key, day_key, parts, next_day)


def test_midnight_moves_a_whole_day(spark):
    row = spark.range(1).select(times.next_day_start(F.lit(1577836800000), "UTC").alias("n")).first()
    assert row.n == 1577836800000 + 86_400_000


def test_epoch_text_rules(spark):
    cases = {
        "1556618400000": 1556618400000,
        "1556618401": 1556618401000,
        "155661840000": None,
        "2019-04-30": None,
        " 155661840": None,
        "+1556618401": None,
        "n/a": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ms for r in df.select("t", times.epoch_text_ms("t").alias("ms")).collect()}
    assert got == cases


def test_legacy_key_uses_weekday(spark, other_zone):
    # 10:00 UTC on Tuesday 23 and Tuesday 30 April 2019 share a legacy key.
    df = spark.createDataFrame([(1556013600000,), (1556618400000,)], "ms long")
    keys = {tuple(r) for r in df.select(*times.calendar_key("ms", legacy=True)).collect()}
    assert keys == {(119, 3, 2, 10)}


def test_half_hour_zone_floors_epoch_hour_first(spark):
    df = spark.range(1).select(F.lit(1556618400000 + 1000).alias("ms"))
    row = df.select(*times.calendar_key(times.floor_ms("ms", times.HOUR_MS), "Asia/Kolkata")).first()
    assert (row.hour, row.day) == (15, 30)
