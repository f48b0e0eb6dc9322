"""Positional CSV fields of an uploaded quote line, and the validation rules.

A line is split at every comma, with no quoting and no trimming. Trailing
empty fields are dropped, so ``',,,,,'`` has no fields, ``'1,2,3,4,5,'`` has
five and an empty line keeps one empty field. Fields after the sixth are
ignored. A carriage return at the end stays inside the last field.

A line is rejected as ``alphabetic`` when any of its first six fields holds a
letter (this is also how header lines go), otherwise as ``short_row`` when
fewer than six fields remain; every other line is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Names of the six positional fields of a quote line, in order.
FIELD_NAMES = ["timestamp", "open", "high", "low", "close", "volume"]

#: Any alphabetic code point, in any script and outside the basic plane too.
LETTER = r"\p{IsAlphabetic}"

ALPHABETIC = "alphabetic"
SHORT_ROW = "short_row"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line) -> Column:
    """Array of the line's fields with trailing empty fields removed."""
    line = _col(line)
    stripped = F.regexp_replace(line, r",+\z", "")
    return (
        F.when((stripped == F.lit("")) & (line != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def field(fields, i: int) -> Column:
    """Field ``i`` (0-based) of a fields array, null where absent."""
    return F.get(_col(fields), i)


def has_letter_in_first_six(line) -> Column:
    """True when the text before the line's sixth comma holds a letter.

    Commas are not letters and dropped trailing fields are empty, so this
    equals testing each of the first six fields.
    """
    return F.substring_index(_col(line), ",", 6).rlike(LETTER)


def reject_reason(line, fields) -> Column:
    """``'alphabetic'``, ``'short_row'`` or null for an accepted line."""
    return (
        F.when(has_letter_in_first_six(line), F.lit(ALPHABETIC))
        .when(F.size(_col(fields)) < 6, F.lit(SHORT_ROW))
        .otherwise(F.lit(None).cast("string"))
    )
