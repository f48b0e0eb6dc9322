"""Tick-count batches: summaries and signals over runs of consecutive quotes.

A producer that replays a file at a fixed pace puts about the same number
of quotes in each time batch. On tables that becomes: cut each
symbol's quotes, in arrival order, into consecutive batches of ``n`` quotes
(the last may be shorter), numbered from 0.

Positions within a symbol are computed in two levels (see
``tickflow.operators.ordering``), and the comparison with the previous
batch or period is an equi-join on ``index - 1``: the numbering is dense, so
no window has to hold a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.functions.signal_math import CORRECTED, statistic
from tickflow.operators.ordering import DEFAULT_BLOCK, arrival_rank, rank_in_blocks
from tickflow.operators.rollup import rollup_summaries
from tickflow.operators.signals import signals_from_periods
from tickflow.operators.summaries import summarize_quotes
from tickflow.plans.ingest import ingest_lines, quotes_of_lines
from tickflow.sources.sinks import write_and_reload, write_table
from tickflow.sources.tables import read_quote_files, read_quote_lines, read_quotes

BATCH_SIZE = 5
BATCHES_PER_PERIOD = 12
COUNT_SIGNAL_THRESHOLD = 0.05
FILE_SIGNAL_THRESHOLD = 0.5


def count_batches(quotes: DataFrame, batch_size: int = BATCH_SIZE, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per symbol and count batch of ``batch_size`` quotes in ``seq`` order: the summary."""
    ranked = arrival_rank(quotes, ["symbol"], "seq", block_size, "_rank")
    batched = ranked.withColumn("batch", F.expr(f"_rank div {int(batch_size)}"))
    stats = summarize_quotes(batched, ["symbol", "batch"], "seq")
    return stats.withColumnRenamed("n", "count")


def count_batch_stats(spark: SparkSession, base_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Summaries over batches of ``batch_size`` consecutive quotes per symbol in arrival order."""
    return count_batches(read_quotes(spark, base_dir), batch_size)


COUNT_BATCH_STATS_SQL = """
WITH r AS (
  SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1) // 5 AS batch FROM quotes
)
SELECT symbol, batch, count(*) AS count,
       avg(open) AS mean_open, avg(high) AS mean_high, avg(low) AS mean_low, avg(close) AS mean_close,
       CAST(sum(CAST(trunc(volume) AS BIGINT)) // count(*) AS DOUBLE) AS mean_volume,
       arg_max(timestamp, seq) AS last_timestamp, arg_max(close, seq) AS last_close
FROM r GROUP BY ALL
"""


def signals_of_dense_periods(periods: DataFrame, index_col: str, threshold: float, work_dir: str) -> DataFrame:
    """Signals of per-symbol periods numbered densely from 0 (statistic, mean_volume, last values).

    The period table is written once under ``work_dir`` and read back for both
    sides of the self-join that finds each period's predecessor, so the
    ranking and aggregation upstream run once (and a lost executor re-reads
    the written table instead of recomputing them).
    """
    spark = periods.sparkSession
    written = write_and_reload(spark, periods, f"{work_dir}/periods")
    return signals_from_periods(written, ["symbol"], index_col, threshold, dense=True)


def count_batch_signals(spark: SparkSession, base_dir: str, batch_size: int = BATCH_SIZE,
                        batches_per_period: int = BATCHES_PER_PERIOD,
                        threshold: float = COUNT_SIGNAL_THRESHOLD, formula: str = CORRECTED) -> DataFrame:
    """Tick-count flagship: batches of 5 quotes, periods of 12 batches, signals per symbol and period."""
    batches = count_batch_stats(spark, base_dir, batch_size)
    keyed = batches.withColumn("period", F.expr(f"batch div {int(batches_per_period)}"))
    periods = rollup_summaries(keyed, ["symbol", "period"], "batch", formula)
    return signals_of_dense_periods(periods, "period", threshold, new_work_dir(spark, "count_batch_signals"))


COUNT_BATCH_SIGNALS_SQL = "WITH b AS (" + COUNT_BATCH_STATS_SQL + """),
r AS (
  SELECT symbol, batch // 12 AS period,
         avg(mean_high) AS H, avg(mean_low) AS L, avg(mean_open) AS O, avg(mean_close) AS C,
         avg(mean_volume) AS V, arg_max(last_timestamp, batch) AS ts, arg_max(last_close, batch) AS last_close
  FROM b GROUP BY ALL
),
st AS (SELECT *, V * ((H + L + O + C) / 4.0) AS statistic FROM r),
pv AS (SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY period), 0.0) AS prev FROM st),
dl AS (
  SELECT *, CASE WHEN 100 * V = 0
                 THEN CASE WHEN statistic - prev > 0 THEN 'Infinity'::DOUBLE
                           WHEN statistic - prev < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
                 ELSE (statistic - prev) / (100 * V) END AS delta
  FROM pv WHERE prev <> 0
),
ac AS (
  SELECT *, CASE WHEN isnan(delta) THEN NULL WHEN delta > 0.05 THEN 'sell'
                 WHEN delta >= 0 AND delta <= 0.05 THEN 'hold'
                 WHEN delta < 0 AND delta < 0.05 THEN 'buy' END AS action
  FROM dl
)
SELECT symbol, period, ts AS timestamp, last_close, statistic, delta, action FROM ac WHERE action IS NOT NULL
"""


#: Lines of one file ranked together: a block is a file's run of this many line numbers.
LINE_BLOCK = 1 << 16


def file_quote_batches(quotes: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per symbol, typed file quotes cut into batches in upload order, each summarised.

    A symbol's arrival order is the file's ``received_at``, then ``file_id``,
    then ``line_no``. A block of the two-level ranking is a run of at most
    ``LINE_BLOCK`` line numbers of one file, so even a huge file is ranked by
    many tasks.
    """
    blocked = quotes.withColumn("_line_block", F.expr(f"line_no div {LINE_BLOCK}"))
    ranked = rank_in_blocks(
        blocked, ["symbol"], ["file_id", "_line_block"], ["received_at", "file_id", "_line_block"], ["line_no"], "_rank"
    ).drop("_line_block")
    batched = ranked.withColumn("batch", F.expr(f"_rank div {int(batch_size)}"))
    return summarize_quotes(batched, ["symbol", "batch"], F.struct("received_at", "file_id", "line_no"))


def files_to_signals(spark: SparkSession, base_dir: str, batch_size: int = BATCH_SIZE,
                     threshold: float = FILE_SIGNAL_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """All stages from raw uploads: validate lines, batch quotes per symbol, signal batch to batch.

    Rejected lines are written to ``<out_dir>/rejects``; the signals are
    returned. Each batch is its own period: its statistic is its mean volume
    times its average mean price, compared with the symbol's previous batch.
    """
    out_dir = out_dir or new_work_dir(spark, "files_to_signals")
    files = read_quote_files(spark, base_dir).select("file_id", "symbol", "topic", "received_at")
    lines = read_quote_lines(spark, base_dir).join(files, "file_id")
    _, rejects = ingest_lines(lines)
    write_table(rejects, f"{out_dir}/rejects")
    batches = file_quote_batches(quotes_of_lines(lines), batch_size)
    periods = batches.withColumn(
        "statistic", statistic("mean_high", "mean_low", "mean_open", "mean_close", "mean_volume")
    )
    return signals_of_dense_periods(periods, "batch", threshold, out_dir)


def _files_to_signals_sql() -> str:
    from tickflow.plans.ingest import LINES_TO_QUOTES_SQL

    return "WITH q AS (" + LINES_TO_QUOTES_SQL + """),
r AS (
  SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY received_at, file_id, line_no) - 1) // 5 AS batch
  FROM q
),
b AS (
  SELECT symbol, batch, avg(open) AS O, avg(high) AS H, avg(low) AS L, avg(close) AS C,
         CAST(sum(CAST(trunc(volume) AS BIGINT)) // count(*) AS DOUBLE) AS V,
         arg_max(timestamp, (received_at, file_id, line_no)) AS ts,
         arg_max(close, (received_at, file_id, line_no)) AS last_close
  FROM r GROUP BY ALL
),
st AS (SELECT *, V * ((H + L + O + C) / 4.0) AS statistic FROM b),
pv AS (SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY batch), 0.0) AS prev FROM st),
dl AS (
  SELECT *, CASE WHEN 100 * V = 0
                 THEN CASE WHEN statistic - prev > 0 THEN 'Infinity'::DOUBLE
                           WHEN statistic - prev < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
                 ELSE (statistic - prev) / (100 * V) END AS delta
  FROM pv WHERE prev <> 0
),
ac AS (
  SELECT *, CASE WHEN isnan(delta) THEN NULL WHEN delta > 0.5 THEN 'sell'
                 WHEN delta >= 0 AND delta <= 0.5 THEN 'hold'
                 WHEN delta < 0 AND delta < 0.5 THEN 'buy' END AS action
  FROM dl
)
SELECT symbol, batch, ts AS timestamp, last_close, statistic, delta, action FROM ac WHERE action IS NOT NULL
"""


FILES_TO_SIGNALS_SQL = _files_to_signals_sql()
