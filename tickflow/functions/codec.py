"""JSON codecs of the two message kinds, as DataFrame-wide column transforms.

Quote messages carry six string members (the raw CSV texts); stats messages
carry ``lastTimestamp`` text and six numbers. Decoding parses each value once
with ``from_json``; every member is read as text so that numbers written as
strings and junk text can both be decoded leniently afterwards.

A message is *bad* when its value is not a JSON object (truncated or
otherwise invalid) or when a required member is missing or JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.numbers import lenient_double
from tickflow.schemas import QUOTE_FIELDS, STATS_FIELDS

#: Strict JSON, as a standard JSON deserializer reads it: no single quotes
#: and no NaN / Infinity tokens.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

BAD_MESSAGE = "bad_message"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text_schema(members) -> str:
    return "array<struct<" + ", ".join(f"`{m}`: string" for m in members) + ">>"


def parse_members(value, members) -> Column:
    """Struct of the named members as text; null unless the value is exactly one JSON object.

    The value is read as the only element of an array, as a parser of single
    objects would accept any text after the first one. If it holds a bracket, which
    could end that array early, it must also parse as the only member of an object.
    """
    text = _col(value)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), _text_schema(members), _JSON_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", _JSON_OPTIONS)["v"]

    def only_element(found: Column) -> Column:
        whole = ((F.size(found) == 1) & F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
                 & (~text.contains("]") | member.isNotNull()))
        return F.when(whole, F.get(found, F.lit(0)))

    # The function's argument is worked out once, though its body uses it twice.
    return F.get(F.transform(F.array(parsed), only_element), F.lit(0))


def is_good(parsed, members) -> Column:
    """True when the parsed value is a JSON object holding every member, none null."""
    ok = _col(parsed).isNotNull()
    for m in members:
        ok = ok & _col(parsed)[m].isNotNull()
    return F.coalesce(ok, F.lit(False))


def quote_value(parsed) -> list[Column]:
    """Typed quote columns from a parsed quote message (timestamp text kept)."""
    p = _col(parsed)
    cols = [p["timestamp"].alias("timestamp")]
    cols += [lenient_double(p[m]).alias(m) for m in QUOTE_FIELDS[1:]]
    return cols


#: Stats wire member -> column name.
STATS_COLUMNS = {
    "lastTimestamp": "last_timestamp",
    "meanHigh": "mean_high",
    "meanLow": "mean_low",
    "meanOpen": "mean_open",
    "meanClose": "mean_close",
    "meanVolume": "mean_volume",
    "lastClose": "last_close",
}


def stats_value(parsed) -> list[Column]:
    """Typed summary columns from a parsed stats message."""
    p = _col(parsed)
    cols = [p["lastTimestamp"].alias("last_timestamp")]
    cols += [lenient_double(p[m]).alias(STATS_COLUMNS[m]) for m in STATS_FIELDS[1:]]
    return cols


def encode_quote(*texts) -> Column:
    """Six-member JSON object of quote field texts, in wire order, all strings."""
    return F.to_json(
        F.struct(*[_col(t).cast("string").alias(n) for t, n in zip(texts, QUOTE_FIELDS)]),
        {"ignoreNullFields": "false"},
    )


def encode_stats(last_timestamp, mean_high, mean_low, mean_open, mean_close, mean_volume, last_close) -> Column:
    """Seven-member stats JSON object in wire order; numbers stay numbers."""
    return F.to_json(
        F.struct(
            _col(last_timestamp).alias("lastTimestamp"),
            _col(mean_high).alias("meanHigh"),
            _col(mean_low).alias("meanLow"),
            _col(mean_open).alias("meanOpen"),
            _col(mean_close).alias("meanClose"),
            _col(mean_volume).alias("meanVolume"),
            _col(last_close).alias("lastClose"),
        ),
        {"ignoreNullFields": "false"},
    )
