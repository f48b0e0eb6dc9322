"""Correlated symbols against a plain loop over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from tickflow.plans import similarity


@pytest.mark.parametrize("blocks", [1, 4])
def test_correlated_pairs_equal_a_loop_over_all_pairs(spark, blocks, monkeypatch):
    r, first = random.Random(8), dt.date(2026, 3, 2)
    market = [[r.gauss(0, 0.02) for _ in range(40)] for _ in range(3)]
    prices = {}
    for s in range(24):
        price = 10.0 ** r.randint(0, 4)
        for k in range(40):
            price *= 1 + market[s % 3][k] + r.gauss(0, 0.008)
            if r.random() < 0.9:
                prices[f"s{s:02}", first + dt.timedelta(k)] = price
    for k in range(40):
        prices["flat", first + dt.timedelta(k)] = 3.0
        prices["é", first + dt.timedelta(k)] = prices["Z", first + dt.timedelta(k)] = 5.0 + k % 7
        if k < 10:
            prices["short", first + dt.timedelta(k)] = 5.0 + k % 7
    rows = [(*k, p) for k, p in prices.items()] + [(None, first + dt.timedelta(k), 5.0 + k % 7) for k in range(40)]
    monkeypatch.setattr(similarity, "STEP_COLUMNS", 7)
    returns = similarity.daily_returns(spark.createDataFrame(rows, "symbol string, trade_day date, price double"))
    got = [tuple(x) for x in similarity.correlated_pairs(returns, blocks).collect()]

    moves = {}
    for symbol in {s for s, _ in prices}:
        days = sorted(d for s, d in prices if s == symbol)
        moves[symbol] = {(a, b): prices[symbol, b] / prices[symbol, a] - 1 for a, b in zip(days, days[1:])}
    want = {}
    for a in moves:
        for b in moves:
            both = sorted(set(moves[a]) & set(moves[b]))
            x, y = ([moves[s][k] for k in both] for s in (a, b))
            if a < b and len(both) >= 10 and len(set(x)) > 1 and len(set(y)) > 1:
                c = np.corrcoef(x, y)[0, 1]
                if c >= 0.8 or math.isclose(c, 0.8, abs_tol=1e-9):
                    want[a, b] = (len(both), pytest.approx(c))
    assert len(got) == len(want) > 20 and {g[:2]: g[2:] for g in got} == want
    assert ("Z", "é") in want and not any("flat" in k or "short" in k for k in want)


def test_no_prices_give_no_pairs(spark):
    none = spark.createDataFrame([], "symbol string, trade_day date, price double")
    assert similarity.correlated_pairs(similarity.daily_returns(none), 2).count() == 0
