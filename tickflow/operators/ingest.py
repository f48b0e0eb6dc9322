"""Validate uploaded CSV lines and turn the accepted ones into messages or quotes.

Validation is a row-local ``select``: no shuffle, so it runs wherever the
lines are read. Every line gets exactly one outcome, accepted or rejected
with a reason, so accepted plus rejected lines always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.codec import encode_quote
from tickflow.functions.csv_fields import FIELD_NAMES, field, reject_reason, split_fields
from tickflow.functions.numbers import lenient_double


def tag_symbol(lines: DataFrame, symbol) -> DataFrame:
    """Attach the symbol a file was uploaded under: a fixed text, or a Column per row.

    Passing a Column (for instance one derived from the file path) lets one
    job ingest many files, each under its own symbol.
    """
    value = symbol if isinstance(symbol, Column) else F.lit(symbol)
    return lines.withColumn("symbol", value.cast("string"))


def parse_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``n_fields`` and ``f0``..``f5`` (null where absent), and ``reason``."""
    fields = split_fields(line_col)
    with_fields = lines.withColumn("_fields", fields)
    return with_fields.select(
        *lines.columns,
        F.size("_fields").cast("int").alias("n_fields"),
        *[field("_fields", i).alias(f"f{i}") for i in range(6)],
        reject_reason(line_col, "_fields").alias("reason"),
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines with no reject reason."""
    return parsed.filter(F.col("reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines with a reject reason."""
    return parsed.filter(F.col("reason").isNotNull())


def quote_message_value(parsed: DataFrame) -> DataFrame:
    """Add ``value``: the six field texts as a JSON object of strings, verbatim."""
    return parsed.withColumn("value", encode_quote(*[F.col(f"f{i}") for i in range(6)]))


def typed_quote_columns() -> list:
    """Typed quote columns from the fields: timestamp text, lenient numbers."""
    cols = [F.col("f0").alias("timestamp")]
    cols += [lenient_double(F.col(f"f{i}")).alias(FIELD_NAMES[i]) for i in range(1, 6)]
    return cols
