"""Lenient number decoding equals a plain definition of a decimal number, on random texts."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.functions.numbers import lenient_double

DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def expected_value(text: str) -> float:
    t = text.strip("".join(chr(i) for i in range(0x21)))
    return float(t) if DECIMAL.fullmatch(t) else 0.0


TEXTS = st.lists(
    st.text(alphabet=st.sampled_from(list("0123456789eE+-. \t\r\n$xdfNaI,")), max_size=10),
    min_size=1, max_size=80,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=TEXTS)
def test_lenient_double_matches_decimal_definition(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    got = spark.createDataFrame(rows, "i int, t string").select("i", lenient_double("t").alias("v")).collect()
    for r in got:
        assert r.v == expected_value(texts[r.i]), repr(texts[r.i])


def test_named_cases(spark):
    cases = {"7": 7.0, " 7 ": 7.0, "-1.5": -1.5, "+0.5": 0.5, "2.": 2.0, "1e5": 1e5, "": 0.0, "$5": 0.0,
             "1.2.3": 0.0, "-": 0.0, "NaN": 0.0, "Infinity": 0.0, "1d": 0.0, "0x10": 0.0, "1815\r": 1815.0,
             '"1': 0.0, ".5": 0.5, ".": 0.0, "e5": 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", lenient_double("t").alias("v")).collect()}
    assert got == cases
    assert spark.createDataFrame([(None,)], "t string").select(lenient_double(F.col("t")).alias("v")).collect()[0].v is None
