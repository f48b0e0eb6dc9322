"""Volatility, accounts and streaming alerts and candles against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from tickflow import schemas
from tickflow.plans.activity import volatility
from tickflow.streaming import jobs, watch
from tickflow.streaming.io import run_to_end, stream_parquet

HALF_HOUR = dt.timedelta(minutes=30)
T0 = dt.datetime(2026, 3, 2, 22, 0)


def made_up_quotes(n: int, minutes: list[float], seed: int = 1) -> list[tuple]:
    """Quotes of three spellings of two symbols over some hours around midnight, in no order, some at equal times."""
    r = random.Random(seed)
    return [(seq, r.choice(["aaa", "AAA ", "bbb"]), T0 + dt.timedelta(minutes=r.choice(minutes)), "x", 5.0, 9.0, 4.0,
             r.choice([5.0, 5.0, 5.5, 6.25]), 1.0) for seq in range(n)]


@pytest.mark.parametrize("minutes", [[k / 2 for k in range(400)], [k * 15.0 for k in range(12)], [k * 30.0 for k in range(9)]])
def test_volatility_of_each_window(spark, minutes):
    rows = made_up_quotes(200, minutes)
    got = {r.seq: (r.quotes, r.volatility) for r in volatility(spark.createDataFrame(rows, schemas.QUOTES)).collect()}
    assert len(got) == len(rows)
    for seq, symbol, t, *_ in rows:
        window = [c for _, _, c in sorted((r[2], r[0], r[7]) for r in rows if r[1] == symbol and t - HALF_HOUR < r[2] <= t)]
        moves = [math.log(b / a) ** 2 for a, b in zip(window, window[1:], strict=False)]
        assert got[seq][0] == len(window)
        assert got[seq][1] == (pytest.approx(math.sqrt(sum(moves)), rel=1e-9) if moves else None)
        assert any(moves) or not got[seq][1]


def test_volatility_of_odd_rows(spark):
    """Quotes without a symbol are one series, a repeated ``seq`` counts each time, and no quotes give no rows."""
    at = [T0 + dt.timedelta(minutes=m) for m in (0, 29, 30, 59, 60)]
    rows = [(7, None, t, "x", 5.0, 9.0, 4.0, c, 1.0) for t, c in zip(at, [5.0, 6.0, 6.0, 7.0, 7.0], strict=True)]
    got = {r.event_time: (r.symbol, r.quotes, r.volatility) for r in volatility(spark.createDataFrame(rows, schemas.QUOTES)).collect()}
    up, more = math.log(6 / 5), math.log(7 / 6)
    want = [(None, 1, None), (None, 2, up), (None, 2, 0.0), (None, 2, more), (None, 2, 0.0)]
    for t, (symbol, quotes, value) in zip(at, want, strict=True):
        assert got[t] == (symbol, quotes, value if value is None else pytest.approx(value, rel=1e-9)), t
    assert volatility(spark.createDataFrame([], schemas.QUOTES)).count() == 0


def quiet_by_hand(rows: list[tuple]) -> set[tuple]:
    out = set()
    for symbol, day in {(r[1].strip().upper(), r[2].date()) for r in rows if r[2]}:
        of_day = [r for r in rows if r[2] and r[2].date() == day]
        times, end = sorted({r[2] for r in of_day if r[1].strip().upper() == symbol}), max(r[2] for r in of_day)
        for t, back in zip(times, [*times[1:], None], strict=True):
            if (back is None or back - t >= HALF_HOUR) and end - t >= HALF_HOUR:
                out.add((symbol, t, back))
    return out


def test_quiet_symbols_over_batches_and_a_restart(spark, tmp_path):
    rows = made_up_quotes(60, [k * 7.5 for k in range(80)], 4)
    rows.append((99, "ccc", None, "x", 5.0, 9.0, 4.0, 5.0, 1.0))
    raised = set()
    for upto in (20, 40, 61):
        part = rows[upto - 20:upto] if upto < 61 else rows[40:]
        spark.createDataFrame(part, schemas.QUOTES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        source = stream_parquet(spark, f"{tmp_path}/landing", schemas.QUOTES, 1)
        run_to_end([watch.start_quiet_symbols(source, f"{tmp_path}/out", f"{tmp_path}/checkpoint")])
        got = {tuple(r) for r in watch.read_quiet_symbols(spark, f"{tmp_path}/out").collect()}
        assert got == quiet_by_hand(rows[:upto])
        raised |= got
    assert raised - got  # late quotes changed some alerts


def test_candles_of_kept_quotes_take_one_shuffle(spark, tmp_path, monkeypatch):
    """Kept quotes are dealt out by symbol and hour once, for the changed hours, the copies and the candles."""
    plans, keep = [], jobs.upsert_batch
    monkeypatch.setattr(jobs, "upsert_batch", lambda df, *rest: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or keep(df, *rest))
    rows = made_up_quotes(30, [k * 7.5 for k in range(40)]) + [(99, None, T0, "x", 5.0, 9.0, 4.0, 5.0, 1.0)]
    spark.createDataFrame(rows, schemas.QUOTES).write.parquet(f"{tmp_path}/landing")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run_to_end([jobs.start_candle_upserts(stream_parquet(spark, f"{tmp_path}/landing", schemas.QUOTES),
                                              f"{tmp_path}/out", f"{tmp_path}/checkpoint")])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plans and all("Exchange" not in p[:p.index("SortMergeJoin")] for p in plans)
    assert jobs.read_candles(spark, f"{tmp_path}/out").where("symbol is null").count() == 0


def test_messages_without_a_summary(spark, tmp_path):
    """Waits span sessions, equal keys and redelivered copies; only closed waits are judged."""
    quote = '{"timestamp":"t","open":"1","high":"1","low":"1","close":"1","volume":"1"}'
    stats = '{"lastTimestamp":"t","meanHigh":1,"meanLow":1,"meanOpen":1,"meanClose":1,"meanVolume":1,"lastClose":1}'

    def rows(topic: str, value: str, found: list[tuple]) -> list[tuple]:
        return [(topic, 0, 1000 * s + ord(k or "0"), k, value, T0 + dt.timedelta(seconds=s)) for k, s in found]

    prices = [rows("PRICES", quote, [("a", 0), ("a", 0), ("b", 0), (None, 5), ("a", 100), ("a", 170)]),
              rows("prices", quote, [("b", 175), ("a", 300), ("a", 900)])]
    sums = [rows("stats", stats, [("a", 60), ("b", 61), (None, 5), ("a", 99)]), rows("stats", stats, [("a", 230), ("b", 174), ("a", 900)])]
    for part, also in zip(prices, sums, strict=True):
        for name, found in (("prices", part), ("stats", also)):
            spark.createDataFrame(found, schemas.ENVELOPE).write.mode("append").parquet(f"{tmp_path}/{name}")
        run_to_end([watch.start_unsummarised(*(stream_parquet(spark, f"{tmp_path}/{n}", schemas.ENVELOPE) for n in ("prices", "stats")),
                                             f"{tmp_path}/lost", f"{tmp_path}/checkpoint")])
    got = sorted((r.key, r.s) for r in watch.read_unsummarised(spark, f"{tmp_path}/lost").withColumn(
        "s", F.unix_seconds("msg_time") - int(T0.replace(tzinfo=dt.timezone.utc).timestamp())).collect())
    assert got == [("a", 100), ("a", 300), ("b", 0), ("b", 175)]
