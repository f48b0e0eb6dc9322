"""The signal arithmetic: statistic, IEEE division, classification, text lines.

statistic = V * ((H + L + O + C) / 4.0), volume times average price, with the
operands in that order. delta = (statistic - prev) / (100 * V) in IEEE
doubles: a zero divisor gives plus or minus Infinity, or NaN for 0 / 0.

Classification against a threshold t: ``sell`` if delta > t; ``hold`` if
0 <= delta <= t; ``buy`` if delta < 0 and delta < t; no signal otherwise
(NaN, or t <= delta < 0 when t is negative).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SELL, HOLD, BUY = "sell", "hold", "buy"

#: Roll-up formulas. ``corrected`` takes each mean from its own field;
#: ``as_written`` takes the open and volume means from the highs and the
#: close mean from the lows, so only highs and lows reach the statistic.
CORRECTED = "corrected"
AS_WRITTEN = "as_written"
FORMULAS = (CORRECTED, AS_WRITTEN)

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def statistic(h, l, o, c, v) -> Column:
    """Volume times average price: ``v * ((h + l + o + c) / 4.0)``."""
    return _col(v) * ((_col(h) + _col(l) + _col(o) + _col(c)) / F.lit(4.0))


def ieee_divide(num, den) -> Column:
    """``num / den`` with IEEE semantics for a zero divisor (no error, no null)."""
    num, den = _col(num), _col(den)
    signed_inf = F.when(den.cast("string").startswith("-"), F.lit(-_INF)).otherwise(F.lit(_INF))
    return F.when(den == F.lit(0.0), num * signed_inf).otherwise(num / den)


def delta(stat, prev, volume) -> Column:
    """Change of the statistic relative to 100 times the current volume mean."""
    return ieee_divide(_col(stat) - _col(prev), F.lit(100.0) * _col(volume))


def classify(d, threshold: float) -> Column:
    """``'sell'``, ``'hold'``, ``'buy'`` or null (no signal) for a delta."""
    d = _col(d)
    t = F.lit(float(threshold))
    return (
        F.when(F.isnan(d), F.lit(None).cast("string"))
        .when(d > t, F.lit(SELL))
        .when((d >= F.lit(0.0)) & (d <= t), F.lit(HOLD))
        .when((d < F.lit(0.0)) & (d < t), F.lit(BUY))
        .otherwise(F.lit(None).cast("string"))
    )


def java_double_text(x) -> Column:
    """A double as Java prints it: ``13.0``, ``1.0E-4``, ``-Infinity``."""
    return _col(x).cast("string")


def signal_line(timestamp, symbol, last_close, d, action) -> Column:
    """``timestamp,symbol,last_close,delta,action``; a missing text prints as ``null``."""
    null_text = F.lit("null")
    return F.concat_ws(
        ",",
        F.coalesce(_col(timestamp), null_text),
        F.coalesce(_col(symbol), null_text),
        F.coalesce(java_double_text(last_close), null_text),
        F.coalesce(java_double_text(d), null_text),
        _col(action),
    )
