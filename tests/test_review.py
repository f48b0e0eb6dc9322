"""Hindsight signals, fills, clean quotes and replayed messages against plain loops over small rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from tickflow import schemas
from tickflow.plans import replay

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def made_up_quotes(n: int, seed: int) -> list[tuple]:
    """Quotes of two symbols over six days, a third of them late by up to three days."""
    r = random.Random(seed)
    rows = []
    for seq in range(n):
        t = T0 + dt.timedelta(days=6 * seq / n, hours=r.random() * 5) - dt.timedelta(days=r.choice([0, 0, 0, 0, 1, 3]))
        low = round(r.uniform(5, 9), 2)
        rows.append((seq, r.choice(["aaa", "bbb"]), r.choice([t, t, t, t, None]), str(t), low + 1, low + 2, low, low + 1.5,
                     float(r.choice([0, 100, 250]))))
    return rows


def write_quotes(spark, rows, folder):
    spark.createDataFrame(rows, schemas.QUOTES).write.mode("overwrite").parquet(f"{folder}/quotes.parquet")
    return str(folder)


def test_republished_numbers_read_back_equal(spark, tmp_path):
    numbers = [0.0, 1.0, 0.1, 9e8, 1.5e9, 123456789.125, 1e-5, 1.25e-7, 1e22, 1.7976931348623157e308, 5e-324, 12345678.9, -2.5e-4]
    rows = [(k, "a" if k % 2 else "b", T0, "2026-03-02 09:00:00", n, n, n, n, n) for k, n in enumerate(numbers)]
    rows += [(50, "a", T0, "x", 1.0, 1.0, 1.0, 1.0, 1.0), (51, "a", T0, "1", math.nan, 1.0, 1.0, 1.0, 1.0)]
    out = replay.republish_quotes(spark, write_quotes(spark, rows, tmp_path), out_dir=str(tmp_path / "out")).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(len(numbers)))
    assert [r.offset for r in out] == sorted({r.offset for r in out})
    for r, n in zip(out, numbers, strict=True):
        text = json.loads(r.value)["close"]
        assert float(text) == n and not set(text) - set("-.0123456789")
    assert {r.seq for r in spark.read.parquet(str(tmp_path / "out/rejects")).collect()} == {50, 51}
