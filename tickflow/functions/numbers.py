"""Lenient number decoding and truncated volumes.

Quote fields travel as text. A consumer reads a field as a number when its
text, trimmed of control characters and spaces (code points up to U+0020),
is a plain decimal number such as ``7``, ``-1.5``, ``+0.5`` or ``2.``, with an
optional exponent; any other text reads as 0.0 and still counts in means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters trimmed from both ends before parsing: U+0000 to U+0020.
EDGE_CONTROL_OR_SPACE = "".join(chr(i) for i in range(0x21))

#: The only characters a decimal number (with optional sign, point and
#: exponent) is made of. Any other character, such as the letters of
#: ``NaN``, ``Infinity``, a hex prefix or a type suffix, makes the text junk.
DECIMAL_CHARACTERS = "0123456789eE+-."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(text) -> Column:
    """``text`` without leading and trailing characters up to U+0020."""
    return F.trim(_col(text), F.lit(EDGE_CONTROL_OR_SPACE))


def lenient_double(text) -> Column:
    """The decimal value of ``text``, or 0.0 when it is not a number; null stays null.

    A text made only of digits, signs, points and exponent letters is parsed;
    the parse fails (and gives 0.0) unless it is a well-formed decimal such as
    ``7``, ``-1.5``, ``+0.5``, ``2.`` or ``1e5``. No regular expression is
    evaluated, which keeps this cheap on every field of every message.
    """
    t = trim_control(text)
    decimal_alphabet = F.length(F.translate(t, DECIMAL_CHARACTERS, "")) == F.lit(0)
    return (
        F.when(_col(text).isNull(), F.lit(None).cast("double"))
        .when(decimal_alphabet, F.coalesce(t.try_cast("double"), F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )


def truncated_volume(volume) -> Column:
    """Volume truncated toward zero to a whole number (null when not finite)."""
    return _col(volume).try_cast("long")


def truncated_mean(total_col: str, count_col: str) -> Column:
    """Whole-number mean as a double: ``total div count`` (integer division toward zero).

    ``total_col`` holds a sum of truncated volumes, ``count_col`` a row count; both
    are column names. A missing total counts as 0.
    """
    return F.expr(f"cast(coalesce(`{total_col}`, 0L) div `{count_col}` as double)")
