"""The flagship does not depend on how rows are partitioned, and symbols do not affect each other."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.oracle import assert_frames_match
from tickflow import schemas
from tickflow.plans.flagship import signals_of_quotes


def _quotes(spark, base):
    return spark.read.schema(schemas.QUOTES).parquet(os.path.join(base, "quotes.parquet"))


def test_repartitioning_changes_nothing(spark, small_dir):
    q = _quotes(spark, small_dir)
    a = signals_of_quotes(q).toPandas()
    b = signals_of_quotes(q.repartition(7, "seq")).toPandas()
    c = signals_of_quotes(q.orderBy(F.rand(3))).toPandas()
    assert_frames_match(b, a, ["symbol", "trade_day"], rel=1e-9, date_cols=("trade_day",))
    assert_frames_match(c, a, ["symbol", "trade_day"], rel=1e-9, date_cols=("trade_day",))


def test_symbols_are_independent(spark, small_dir):
    q = _quotes(spark, small_dir)
    some = [r.symbol for r in q.select("symbol").distinct().orderBy("symbol").limit(5).collect()]
    full = signals_of_quotes(q).filter(F.col("symbol").isin(some)).toPandas()
    alone = signals_of_quotes(q.filter(F.col("symbol").isin(some))).toPandas()
    assert_frames_match(alone, full, ["symbol", "trade_day"], rel=1e-12, date_cols=("trade_day",))
