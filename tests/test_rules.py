"""Hand-built cases for each rule: CSV validation, summaries, roll-up, signals, decoding, topics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickflow.functions.signal_math import AS_WRITTEN, CORRECTED, classify
from tickflow.operators import messages as msg
from tickflow.operators.ingest import parse_fields, typed_quote_columns
from tickflow.operators.rollup import rollup_summaries
from tickflow.operators.summaries import partition_stats_as_written, summarize_quotes
from tickflow.plans.count_batches import count_batches
from tickflow.plans.flagship import signal_lines, signal_rows
from tickflow.sources.topics import subscribe_pattern, subscribe_topic

# (line, reason, decoded open/high/low/close/volume for accepted lines)
CSV_CASES = [
    ("Date,Open,High,Low,Close,Volume", "alphabetic", None),
    ("2017-01-03,10,12,9,11,100", None, (10, 12, 9, 11, 100)),
    ("2017-01-04,11,14,10,13,201,note", None, (11, 14, 10, 13, 201)),
    ("2017-01-05,null,12,9,11,100", "alphabetic", None),
    ("2017-01-06,10,12,9,11,1e5", "alphabetic", None),
    ("2017-01-07T09:30:00,10,12,9,11,100", "alphabetic", None),
    ("2017-01-08,,12,9,11,100", None, (0, 12, 9, 11, 100)),
    ("2017-01-09,$5,1.2.3,-, 7 ,100", None, (0, 0, 0, 7, 100)),
    ("2017-01-10,é,12,9,11,100", "alphabetic", None),
    ("oops", "alphabetic", None),
    ("2017-01-11,10,12", "short_row", None),
    ("2017-01-12,10,12,9,11,", "short_row", None),
    ("", "short_row", None),
    (",,,,,", "short_row", None),
    ("2017-01-13,10,12,9,11,,9", None, (10, 12, 9, 11, 0)),
    ('2017-01-14,10,12,9,11,"1,000"', None, (10, 12, 9, 11, 0)),
    ("2017-01-15,10,12,9,11,1815\r", None, (10, 12, 9, 11, 1815)),
    ("2017-01-16,+0.5,2.,-1.5,7,100", None, (0.5, 2, -1.5, 7, 100)),
    ("2017-01-17,\U0001d400,12,9,11,100", "alphabetic", None),
    ("2017-01-18,10,12,9,11,100,extra,letters", None, (10, 12, 9, 11, 100)),
]


def test_csv_validation_and_lenient_decoding(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(CSV_CASES)]
    df = spark.createDataFrame(rows, "line_no int, line string")
    parsed = parse_fields(df).select("line_no", "reason", "n_fields", *typed_quote_columns())
    got = {r.line_no: r for r in parsed.collect()}
    for i, (line, reason, values) in enumerate(CSV_CASES):
        r = got[i]
        assert r.reason == reason, (line, r.reason)
        if values is not None:
            assert (r.open, r.high, r.low, r.close, r.volume) == tuple(float(v) for v in values), line


def test_field_counts(spark):
    df = spark.createDataFrame([(",,,,,",), ("1,2,3,4,5,",), ("",), ("a,,b",)], "line string")
    counts = [r.n_fields for r in parse_fields(df).collect()]
    assert counts == [0, 5, 1, 3]


def _quotes(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, seq long, timestamp string, open double, high double, low double, close double, volume double"
    )


def test_summary_means_and_last_by_arrival(spark):
    q = _quotes(spark, [
        ("aaa", 0, "2017-01-03", 10.0, 12.0, 9.0, 11.0, 100.0),
        ("aaa", 1, "2017-01-04", 11.0, 14.0, 10.0, 13.0, 201.0),
        ("bbb", 2, "2017-01-03", 60.0, 63.0, 57.0, 61.5, 300.0),
    ])
    s = {r.symbol: r for r in summarize_quotes(q, ["symbol"], "seq").collect()}
    a = s["aaa"]
    assert (a.n, a.mean_high, a.mean_low, a.mean_open, a.mean_close, a.mean_volume) == (2, 13.0, 9.5, 10.5, 12.0, 150.0)
    assert (a.last_timestamp, a.last_close) == ("2017-01-04", 13.0)
    swapped = _quotes(spark, [
        ("aaa", 1, "2017-01-03", 10.0, 12.0, 9.0, 11.0, 100.0),
        ("aaa", 0, "2017-01-04", 11.0, 14.0, 10.0, 13.0, 201.0),
    ])
    b = summarize_quotes(swapped, ["symbol"], "seq").collect()[0]
    assert (b.last_timestamp, b.last_close) == ("2017-01-03", 11.0)


def test_truncated_mean_volume(spark):
    q = _quotes(spark, [("v", i, "t", 1.0, 1.0, 1.0, 1.0, v) for i, v in enumerate([1.9, 1.9, 2.9])])
    assert summarize_quotes(q, ["symbol"], "seq").collect()[0].mean_volume == 1.0


def test_partition_stats_as_written(spark):
    rows = [
        (0, 0, "aaa", "2017-01-03", 10.0, 12.0, 9.0, 11.0, 100.0),
        (0, 1, "aaa", "2017-01-04", 11.0, 14.0, 10.0, 13.0, 201.0),
        (1, 0, "bbb", "2017-01-03", 60.0, 63.0, 57.0, 61.5, 300.0),
        (1, 1, "ccc", "2017-01-04", 100.0, 105.0, 95.0, 102.5, 500.0),
    ]
    df = spark.createDataFrame(
        rows, "partition int, offset long, symbol string, timestamp string, open double, high double, low double, close double, volume double"
    ).withColumn("topic", F.lit("prices")).withColumn("batch_start", F.lit(0))
    got = {r.partition: r for r in partition_stats_as_written(df).collect()}
    assert len(got) == 2
    p0, p1 = got[0], got[1]
    assert (p0.symbol, p0.mean_open, p0.mean_high, p0.mean_low, p0.mean_close, p0.mean_volume, p0.last_close) == (
        "aaa", 5.25, 6.5, 4.75, 6.0, 75.0, 13.0)
    assert (p1.symbol, p1.mean_open, p1.mean_high, p1.mean_low, p1.mean_close, p1.mean_volume, p1.last_close) == (
        "ccc", 40.0, 42.0, 38.0, 41.0, 200.0, 102.5)


def test_count_batches_of_five(spark):
    q = _quotes(spark, [("x", 10 * i + 3, str(i), 1.0, 1.0, 1.0, float(i), 1.0) for i in range(12)])
    got = sorted((r.batch, r["count"], r.last_close) for r in count_batches(q, 5, block_size=16).collect())
    assert got == [(0, 5, 4.0), (1, 5, 9.0), (2, 2, 11.0)]


# Summaries per period: (high, low, open, close, volume). Period 4 has none.
SCENARIO = {
    1: [(12, 8, 9, 11, 100)],
    2: [(18, 10, 12, 16, 100), (22, 14, 16, 20, 300)],
    3: [(100, 60, 70, 90, 400)],
    5: [(100, 60, 70, 90, 100)],
    6: [(0, 0, 0, 0, 0)],
    7: [(12, 8, 9, 11, 100)],
    8: [(10, 6, 7, 9, 100)],
}
EXPECTED = {
    AS_WRITTEN: {2: (0.1, "hold"), 3: (0.768, "sell"), 5: (0.0, "hold"), 6: (-math.inf, "buy"), 8: (-0.04, "buy")},
    CORRECTED: {2: (0.11, "hold"), 3: (0.72, "sell"), 5: (-2.4, "buy"), 6: (-math.inf, "buy"), 8: (-0.02, "buy")},
}


def _scenario_summaries(spark, symbols=("aaa",)):
    rows = []
    for sym in symbols:
        for period, summaries in SCENARIO.items():
            for k, (h, l, o, c, v) in enumerate(summaries):
                rows.append((sym, dt.date(2017, 1, period), k, float(h), float(l), float(o), float(c), float(v), f"p{period}", float(c)))
    return spark.createDataFrame(
        rows,
        "symbol string, trade_day date, k int, mean_high double, mean_low double, mean_open double, "
        "mean_close double, mean_volume double, last_timestamp string, last_close double",
    )


@pytest.mark.parametrize("formula", [AS_WRITTEN, CORRECTED])
def test_signal_scenario(spark, formula):
    summaries = _scenario_summaries(spark, ("aaa", "bbb"))
    rollup = rollup_summaries(summaries, ["symbol", "trade_day"], "k", formula)
    got = signal_rows(rollup, "trade_day", 0.5).collect()
    for sym in ("aaa", "bbb"):
        mine = {r.trade_day.day: (r.delta, r.action) for r in got if r.symbol == sym}
        assert set(mine) == set(EXPECTED[formula])
        for day, (d, action) in EXPECTED[formula].items():
            assert mine[day][1] == action
            assert mine[day][0] == pytest.approx(d, rel=1e-12, abs=1e-15) if math.isfinite(d) else mine[day][0] == d


def test_as_written_ignores_open_close_volume(spark):
    summaries = _scenario_summaries(spark)
    changed = summaries.withColumn("mean_open", F.col("mean_open") * 3 + 1).withColumn(
        "mean_close", F.lit(-5.0)).withColumn("mean_volume", F.lit(7.0))
    a = signal_rows(rollup_summaries(summaries, ["symbol", "trade_day"], "k", AS_WRITTEN), "trade_day", 0.5)
    b = signal_rows(rollup_summaries(changed, ["symbol", "trade_day"], "k", AS_WRITTEN), "trade_day", 0.5)
    assert sorted(a.collect()) == sorted(b.collect())


BOUNDARIES = [
    (0.5, 0.5, "hold"), (0.5, 0.5001, "sell"), (0.5, -0.0001, "buy"), (0.5, float("nan"), None),
    (0.0, 0.0, "hold"), (-0.5, -0.25, "sell"), (-0.5, -0.5, None), (-0.5, -0.75, "buy"),
    (0.05, float("inf"), "sell"), (0.05, float("-inf"), "buy"),
]


@pytest.mark.parametrize("t,d,action", BOUNDARIES)
def test_classification_boundaries(spark, t, d, action):
    df = spark.createDataFrame([(d,)], "delta double")
    assert df.select(classify("delta", t).alias("a")).collect()[0].a == action


def test_signal_line_format(spark):
    df = spark.createDataFrame(
        [("aaa", dt.date(2017, 1, 4), "2017-01-04", 13.0, 0.1, "hold"),
         ("aaa", dt.date(2017, 1, 5), "2017-01-05", 11.0, 1e-4, "sell"),
         ("aaa", dt.date(2017, 1, 6), None, 11.0, float("-inf"), "buy")],
        "symbol string, trade_day date, timestamp string, last_close double, delta double, action string",
    )
    lines = [r.line for r in signal_lines(df).orderBy("trade_day").collect()]
    assert lines == ["2017-01-04,aaa,13.0,0.1,hold", "2017-01-05,aaa,11.0,1.0E-4,sell", "null,aaa,11.0,-Infinity,buy"]


def _envelopes(spark, values, topic="prices"):
    rows = [(topic, 0, i, "k", v, dt.datetime(2026, 3, 2, 10, 0, 0)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, msg_time timestamp")


def test_quote_message_decoding(spark):
    values = [
        '{"timestamp":"t","open":"10.5","high":12,"low":" 7 ","close":"$5","volume":"1.2.3","extra":"x"}',
        "{bad",
        '{"timestamp":"2017-01-03"}',
        '{"timestamp":"t","open":null,"high":"1","low":"1","close":"1","volume":"1"}',
        "[1, 2]",
        '{"timestamp":"t","open":"+0.5","high":"2.","low":"-1.5","close":"","volume":"-"}',
    ]
    env = _envelopes(spark, values)
    good = {r.offset: r for r in msg.decode_quotes(env).collect()}
    assert set(good) == {0, 5}
    g = good[0]
    assert (g.timestamp, g.open, g.high, g.low, g.close, g.volume) == ("t", 10.5, 12.0, 7.0, 0.0, 0.0)
    g = good[5]
    assert (g.open, g.high, g.low, g.close, g.volume) == (0.5, 2.0, -1.5, 0.0, 0.0)
    bad = {r.offset: r.reason for r in msg.bad_quote_messages(env).collect()}
    assert bad == {1: "bad_message", 2: "bad_message", 3: "bad_message", 4: "bad_message"}


def test_stats_message_decoding(spark):
    values = [
        '{"lastTimestamp":"t","meanHigh":2.5,"meanLow":"1.5","meanOpen":2,"meanClose":2,"meanVolume":10.0,"lastClose":2}',
        '{"lastTimestamp":null,"meanHigh":0,"meanLow":0,"meanOpen":0,"meanClose":0,"meanVolume":0,"lastClose":0}',
        '{"lastTimestamp":"t","meanHigh":2.5}',
    ]
    env = _envelopes(spark, values, "stats")
    good = msg.decode_stats(env).collect()
    assert [(r.offset, r.mean_high, r.mean_low, r.mean_volume) for r in good] == [(0, 2.5, 1.5, 10.0)]
    assert sorted(r.offset for r in msg.bad_stat_messages(env).collect()) == [1, 2]


def test_topic_matching(spark):
    topics = ["prices", "PRICES", "Prices", "prices2", "prices_eu", "stats", "xprices"]
    rows = [(t, 0, 0, "k", "{}", dt.datetime(2026, 3, 2)) for t in topics]
    env = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, msg_time timestamp")
    assert sorted(r.topic for r in subscribe_pattern(env, "prices").collect()) == ["PRICES", "Prices", "prices"]
    assert [r.topic for r in subscribe_topic(env, "stats").collect()] == ["stats"]


def test_kafka_rows_become_envelopes(spark):
    from tickflow.sources.topics import envelope_from_kafka, kafka_options, kafka_records

    rows = [(bytearray(b"QQZX"), bytearray(b'{"a":1}'), "prices", 3, 17, dt.datetime(2026, 3, 2, 9, 0))]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    env = envelope_from_kafka(kafka).collect()[0]
    assert (env.topic, env.partition, env.offset, env.key, env.value) == ("prices", 3, 17, "QQZX", '{"a":1}')
    assert kafka_options(pattern="prices") == {"subscribePattern": "(?i)prices"}
    assert kafka_options(topic="stats") == {"subscribe": "stats"}
    out = kafka_records(spark.createDataFrame([("k", "v")], "key string, value string"), "stats").collect()[0]
    assert (out.key, out.value, out.topic) == ("k", "v", "stats")


def test_a_message_is_exactly_one_json_object(spark):
    from tickflow.functions.codec import is_good, parse_members

    good = ['{"a":"1","b":2}', ' {"b":{"c":1},"a":1} ', '{"a":"1","b":"}"}\n', '{"a":"]","b":[1,[2]]}', '{"a":[],"b":"] x}"} ']
    # deliberately corrupted values
    bad = ['{"a":"1","b":2} x', '{"a":"1","b":2}{"a":"1","b":2}', '{"a":"1","b":2},{"a":"1","b":2}', '{"a":"1","b":2,}',
           '[{"a":"1","b":2}]', '{"a":"1","b":2}]', '{"a":"1","b":2}] x}', '{"a":"1","b":2}]}', '{"a":"1","b":[2]}],"c":{}',
           '{"a":"1"}', '{"a":"1","b":null}', '{"a":"1","b":', '"x"', "", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = [r.g for r in rows.select(is_good(parse_members("v", ["a", "b"]), ["a", "b"]).alias("g")).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_upper_case_by_character(spark):
    from tickflow.plans.monitoring import upper_simple

    row = spark.sql("SELECT 'straße-é' AS s").select(upper_simple(F.col("s")).alias("u")).first()
    assert row.u == "STRAßE-É"


def test_extreme_volumes_do_not_stop_a_summary(spark):
    from tickflow.operators.summaries import summarize_quotes

    rows = [("a", k, "t", 1.0, 1.0, 1.0, 1.0, 9e18) for k in range(2)] + [("b", 3, "t", 1.0, 1.0, 1.0, 1.0, 5.9)]
    quotes = spark.createDataFrame(rows, "symbol string, seq int, timestamp string, open double, high double, low double, close double, volume double")
    got = {r.symbol: r.mean_volume for r in summarize_quotes(quotes, ["symbol"], "seq").collect()}
    assert got == {"a": 0.0, "b": 5.0}
