"""Arrival-order positions within a key, without funnelling a key into one task.

A window ``partitionBy(symbol).orderBy(seq)`` sends every row of a symbol to
one task; a symbol that holds a third of all quotes would then be sorted by a
single core. These helpers work in two levels instead. Rows are grouped into
blocks of ``block_size`` consecutive sequence numbers; per-block totals (a
tiny table) are accumulated across blocks, and only the rows of one block are
ever ordered together. Since sequence numbers are unique within a key, a
block holds at most ``block_size`` rows of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_BLOCK = 1 << 20

#: Rows that a task is to sort at once, on average.
ROWS_A_TASK = 1 << 18

_BLOCK = "_seq_block"


def _with_block(df: DataFrame, seq_col: str, block_size: int) -> DataFrame:
    return df.withColumn(_BLOCK, F.expr(f"`{seq_col}` div {int(block_size)}"))


def _with_plain_keys(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Add never-null copies of key columns (and, for nullable ones, whether they were null).

    Joins and windows over the same plain columns share one shuffle, and a null
    key still meets only null keys.
    """
    plain: dict[str, Column] = {}
    for c in cols:
        field = df.schema[c]
        if field.nullable:
            none = F.lit("" if isinstance(field.dataType, StringType) else 0).cast(field.dataType)
            plain[f"_null_{c}"] = F.col(c).isNull()
            plain[f"_key_{c}"] = F.coalesce(F.col(c), none)
        else:
            plain[f"_key_{c}"] = F.col(c)
    return df.withColumns(plain), list(plain)


def rank_in_blocks(df: DataFrame, keys: list[str], block_cols: list[str], block_order: list[str],
                   row_order: list[str], out_col: str = "rank") -> DataFrame:
    """Add ``out_col``: the 0-based position of each row within its key.

    Rows are ordered by ``block_order`` (constant within a block, e.g. a
    file's upload time and id), then by ``row_order`` within the block. Only
    one block's rows are ever sorted together; the per-block row counts are
    accumulated across a key's blocks in a small table. The rows are counted
    when this is called, to deal them to enough tasks.
    """
    group = keys + [c for c in block_cols if c not in keys]
    group += [c for c in block_order if c not in group]
    df, plain = _with_plain_keys(df, group)
    counts = df.groupBy(*plain).agg(F.count(F.lit(1)).alias("_block_rows"))
    of_key = [c for c in plain if c.removeprefix("_null_").removeprefix("_key_") in keys]
    order = [c for name in block_order for c in plain if c in (f"_null_{name}", f"_key_{name}")]
    before = Window.partitionBy(*of_key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *plain, F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_rows_before")
    )
    in_block = Window.partitionBy(*plain).orderBy(*row_order)
    # A given number of partitions is never merged into fewer, larger ones. It grows with the rows,
    # so that those a task sorts at once stay few whatever the session's setting.
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_A_TASK))
    return df.repartition(parts, *plain).join(offsets, plain).withColumn(
        out_col, F.col("_rows_before") + F.row_number().over(in_block) - F.lit(1)
    ).drop("_rows_before", *plain)


def arrival_rank(df: DataFrame, keys: list[str], seq_col: str = "seq", block_size: int = DEFAULT_BLOCK,
                 out_col: str = "rank") -> DataFrame:
    """Add ``out_col``: the 0-based position of each row among its key's rows in ``seq_col`` order.

    ``seq_col`` must be a whole number, unique within each key.
    """
    blocked = _with_block(df, seq_col, block_size)
    ranked = rank_in_blocks(blocked, keys, [_BLOCK], [_BLOCK], [seq_col], out_col)
    return ranked.drop(_BLOCK)


def max_before(df: DataFrame, keys: list[str], value_col: str, seq_col: str = "seq",
               block_size: int = DEFAULT_BLOCK, out_col: str = "max_before") -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among the key's rows with a smaller ``seq_col``.

    Null when the row has no predecessor (or all predecessors are null).
    """
    blocked, plain = _with_plain_keys(_with_block(df, seq_col, block_size), keys)
    group = [*plain, _BLOCK]
    block_max = blocked.groupBy(*group).agg(F.max(value_col).alias("_block_max"))
    before = Window.partitionBy(*plain).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*group, F.max("_block_max").over(before).alias("_max_prev_blocks"))
    in_block = Window.partitionBy(*group).orderBy(seq_col).rowsBetween(Window.unboundedPreceding, -1)
    return blocked.join(prefix, group).withColumn(
        out_col, F.greatest(F.col("_max_prev_blocks"), F.max(value_col).over(in_block))
    ).drop(*group, "_max_prev_blocks")
