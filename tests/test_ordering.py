"""The two-level ordering helpers equal a brute-force single-window computation."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.operators import ordering
from tickflow.operators.ordering import arrival_rank, max_before, rank_in_blocks

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "a", "A ", None]),
        st.integers(min_value=0, max_value=10_000),
        st.one_of(st.none(), st.integers(min_value=0, max_value=10_000)),
    ),
    min_size=0,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    data = [
        (sym, seq, None if t is None else dt.datetime(2026, 3, 2) + dt.timedelta(seconds=t))
        for sym, seq, t in rows
    ]
    return spark.createDataFrame(data, "symbol string, seq long, event_time timestamp")


@SETTINGS
@given(rows=rows_strategy, block=st.sampled_from([1, 7, 64, 1 << 20]))
def test_arrival_rank_matches_brute_force(spark, rows, block):
    got = {(r.symbol, r.seq): r["rank"] for r in arrival_rank(_df(spark, rows), ["symbol"], "seq", block).collect()}
    expected = {}
    for sym in {r[0] for r in rows}:
        seqs = sorted(s for k, s, _ in rows if k == sym)
        expected.update({(sym, s): i for i, s in enumerate(seqs)})
    assert got == expected


@SETTINGS
@given(rows=rows_strategy, block=st.sampled_from([1, 7, 64, 1 << 20]))
def test_max_before_matches_brute_force(spark, rows, block):
    got = {(r.symbol, r.seq): r.max_before for r in max_before(_df(spark, rows), ["symbol"], "event_time", "seq", block).collect()}
    df_rows = _df(spark, rows).collect()
    expected = {}
    for r in df_rows:
        prior = [o.event_time for o in df_rows if o.symbol == r.symbol and o.seq < r.seq and o.event_time is not None]
        expected[(r.symbol, r.seq)] = max(prior) if prior else None
    assert got == expected


def test_rank_in_blocks_follows_block_order(spark):
    rows = [
        ("s", 2, dt.datetime(2026, 3, 3), 1), ("s", 2, dt.datetime(2026, 3, 3), 2),
        ("s", 1, dt.datetime(2026, 3, 4), 1),
        ("s", 3, dt.datetime(2026, 3, 3), 5),
        ("t", 9, dt.datetime(2026, 3, 1), 4),
    ]
    df = spark.createDataFrame(rows, "symbol string, file_id long, received_at timestamp, line_no int")
    got = rank_in_blocks(df, ["symbol"], ["file_id"], ["received_at", "file_id"], ["line_no"])
    order = {(r.file_id, r.line_no): r["rank"] for r in got.collect()}
    assert order == {(2, 1): 0, (2, 2): 1, (3, 5): 2, (1, 1): 3, (9, 4): 0}


dense_strategy = st.dictionaries(
    st.sampled_from(["A", "B", "a", None]),
    st.lists(st.floats(min_value=-5, max_value=5, allow_nan=False), min_size=1, max_size=12),
    max_size=4,
)


@SETTINGS
@given(series=dense_strategy)
def test_previous_by_index_join_equals_lag(spark, series):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tickflow.operators.signals import with_previous_dense

    rows = [(sym, i, v) for sym, values in series.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "symbol string, period long, statistic double")
    got = {(r.symbol, r.period): r.prev_statistic for r in with_previous_dense(df, ["symbol"], "period").collect()}
    lagged = df.withColumn("p", F.lag("statistic", 1, 0.0).over(Window.partitionBy("symbol").orderBy("period")))
    expected = {(r.symbol, r.period): r.p for r in lagged.collect()}
    assert got == expected


def test_ranked_rows_are_not_merged_into_few_tasks(spark):
    """A task sorts the rows of its own shuffle partition only, however small these are."""
    df = spark.range(4000).select(F.concat(F.lit("S"), F.col("id") % 50).alias("symbol"), F.col("id").alias("seq"))
    ranked = arrival_rank(df, ["symbol"], "seq", 64)
    assert ranked.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_rows_are_ranked_by_more_tasks(spark, monkeypatch):
    """With few shuffle partitions set, a large table is still sorted in small parts."""
    monkeypatch.setattr(ordering, "ROWS_A_TASK", 100)
    df = spark.range(4000).select(F.concat(F.lit("S"), F.col("id") % 50).alias("symbol"), F.col("id").alias("seq"))
    ranked = arrival_rank(df, ["symbol"], "seq", 64)
    assert ranked.rdd.getNumPartitions() == 40
    assert ranked.where(F.col("rank") != F.expr("seq div 50")).isEmpty()
