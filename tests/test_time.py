"""UTC buckets do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickflow.functions.time import floor_time, hour_start, parse_duration, utc_date


def test_buckets_are_utc_under_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(
                F.expr("timestamp_micros(1772495399123456)").alias("t")  # 2026-03-02 23:49:59.123456 UTC
            ).select(
                F.unix_micros(hour_start("t")).alias("h"),
                F.unix_micros(floor_time("t", parse_duration("5 seconds"))).alias("s5"),
                F.unix_date(utc_date("t")).alias("d"),
            ).collect()[0]
            results[zone] = (row.h, row.s5, row.d)
        assert len(set(results.values())) == 1
        h, s5, d = results["UTC"]
        assert dt.datetime.fromtimestamp(h / 1e6, dt.timezone.utc) == dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc)
        assert dt.datetime.fromtimestamp(s5 / 1e6, dt.timezone.utc) == dt.datetime(2026, 3, 2, 23, 49, 55, tzinfo=dt.timezone.utc)
        assert dt.date(1970, 1, 1) + dt.timedelta(days=d) == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_durations():
    assert parse_duration("5 seconds") == 5_000_000
    assert parse_duration("1 hour") == 3_600_000_000
    assert parse_duration("1 day") == 86_400_000_000
    assert parse_duration(2.5) == 2_500_000
