"""Made-up documents for the tests: random words, with the odd cases that every operator must bear."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The last three columns have names that operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, score string, row int"


def words(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeéfgß", k=r.randint(1, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, blank, short, very long, repeated and near-equal texts."""
    base, passage = words(300, 1), words(90, 2)
    return [
        None, "", "  \n\t ", "One", "   Éa", words(30_000, 3), base, base, base.replace("a", "A"),
        base + " end", words(60, 4) + " " + passage + " " + words(60, 5), passage + words(40, 6),
        words(20, 7) + passage, "na " * 400, "na " * 401, words(12, 8), words(13, 9), words(14, 9), words(500, 10)[:800],
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """The texts with ids from 0; the last row is there twice, and one row has no id."""
    rows = [(i, t, None, "s", None, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:], (None, "a text without id", None, None, None, None, None, None)],
                                 SCHEMA) if rows else spark.createDataFrame([], SCHEMA)
