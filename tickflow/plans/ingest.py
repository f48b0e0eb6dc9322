"""Ingest uploaded CSV quote files: validate, key by symbol, publish, quarantine.

Lines come from the ``quote_lines`` table (``file_id, line_no, line``) and
the upload metadata from ``quote_files`` (symbol and target topic per file).
A line is accepted unless a letter appears in its first six fields
(``alphabetic``, which removes header lines) or fewer than six fields remain
(``short_row``). Accepted lines become six-string JSON messages keyed by the
file's symbol exactly as typed; nothing is deduplicated.

The file metadata is joined by ``file_id``. It is small next to the lines, so
adaptive execution turns the join into a broadcast once the actual size is
known to be under the broadcast threshold, and keeps a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.operators.ingest import (
    accepted_lines,
    parse_fields,
    quote_message_value,
    rejected_lines,
    tag_symbol,
    typed_quote_columns,
)
from tickflow.sources.sinks import write_and_reload, write_table
from tickflow.sources.lines import scan_quote_lines
from tickflow.sources.tables import read_quote_files, read_quote_lines
from tickflow.sources.topics import write_topic_folder


def _lines_with_files(spark: SparkSession, base_dir: str) -> DataFrame:
    files = read_quote_files(spark, base_dir).select("file_id", "symbol", "topic", "received_at")
    return read_quote_lines(spark, base_dir).join(files, "file_id")


def parse_quote_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line split positionally into its first six fields, unjudged."""
    parsed = parse_fields(read_quote_lines(spark, base_dir))
    return parsed.select("file_id", "line_no", "n_fields", "f0", "f1", "f2", "f3", "f4", "f5")


PARSE_QUOTE_FIELDS_SQL = r"""
WITH s AS (
  SELECT file_id, line_no, line, regexp_replace(line, ',+$', '') AS stripped FROM quote_lines
),
f AS (
  SELECT file_id, line_no,
         CASE WHEN stripped = '' AND line <> '' THEN []::VARCHAR[]
              ELSE string_split(stripped, ',') END AS fields
  FROM s
)
SELECT file_id, line_no, CAST(len(fields) AS INTEGER) AS n_fields,
       fields[1] AS f0, fields[2] AS f1, fields[3] AS f2, fields[4] AS f3, fields[5] AS f4, fields[6] AS f5
FROM f
"""


def quote_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line ingestion discards, with its reason."""
    parsed = parse_fields(read_quote_lines(spark, base_dir))
    return rejected_lines(parsed).select("file_id", "line_no", "line", "reason")


_REASON_CTE = r"""
WITH s AS (
  SELECT file_id, line_no, line, regexp_replace(line, ',+$', '') AS stripped FROM quote_lines
),
f AS (
  SELECT *, CASE WHEN stripped = '' AND line <> '' THEN 0 ELSE len(string_split(stripped, ',')) END AS n_fields,
         array_to_string(string_split(line, ',')[1:6], ',') AS first_six
  FROM s
),
r AS (
  SELECT *, CASE WHEN regexp_matches(first_six, '\p{L}') THEN 'alphabetic'
                 WHEN n_fields < 6 THEN 'short_row' END AS reason
  FROM f
)"""

QUOTE_LINE_REJECTS_SQL = _REASON_CTE + """
SELECT file_id, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""


def reject_counts_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: lines, accepted and rejected counts per reason (files without lines give 0)."""
    parsed = parse_fields(read_quote_lines(spark, base_dir))
    counts = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason") == "alphabetic", 1)).alias("alphabetic"),
        F.count(F.when(F.col("reason") == "short_row", 1)).alias("short_row"),
    )
    files = read_quote_files(spark, base_dir).select("file_id", "path", "symbol")
    joined = files.join(counts, "file_id", "left")
    return joined.select(
        "file_id", "path", "symbol",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["lines", "accepted", "alphabetic", "short_row"]],
    )


REJECT_COUNTS_BY_FILE_SQL = _REASON_CTE + """,
c AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reason = 'alphabetic') AS alphabetic,
         count(*) FILTER (WHERE reason = 'short_row') AS short_row
  FROM r GROUP BY file_id
)
SELECT f.file_id, f.path, f.symbol,
       coalesce(c.lines, 0) AS lines, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.alphabetic, 0) AS alphabetic, coalesce(c.short_row, 0) AS short_row
FROM quote_files f LEFT JOIN c USING (file_id)
"""


def ingest_lines(lines: DataFrame, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split file lines (with the file's ``symbol`` and ``topic``) into messages and rejects.

    Returns ``(messages, rejects)``: messages are ``file_id, line_no, key,
    topic, value`` and the ``extra`` columns; rejects are ``file_id, line_no,
    line, reason``.
    """
    parsed = parse_fields(lines)
    messages = quote_message_value(accepted_lines(parsed)).select(
        "file_id", "line_no", F.col("symbol").alias("key"), "topic", "value", *extra
    )
    rejects = rejected_lines(parsed).select("file_id", "line_no", "line", "reason")
    return messages, rejects


def _in_parts(lines: DataFrame, size: int = 1 << 20) -> DataFrame:
    """Add ``part``: which run of ``size`` lines of its file a line is in, so that long files are sorted by many tasks."""
    return lines.withColumn("part", F.expr(f"line_no div {size}"))


def ingest_quote_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate uploaded lines, publish accepted ones per topic keyed by symbol, quarantine the rest.

    Writes ``<out_dir>/messages`` (the accepted rows), ``<out_dir>/topics``
    (an Envelope folder per target topic) and ``<out_dir>/rejects``, and
    returns the accepted rows as written. Messages are published in the order in
    which the files were received, and in line order within a file. Lines are judged
    without regard to the upload table, so a bad line of an unknown file is kept too.
    """
    out_dir = out_dir or new_work_dir(spark, "ingest")
    messages, _ = ingest_lines(_lines_with_files(spark, base_dir), ("received_at",))
    written = write_and_reload(spark, messages, f"{out_dir}/messages")
    write_topic_folder(_in_parts(written), f"{out_dir}/topics", ["received_at", "file_id", "part"], ["line_no"])
    write_table(quote_line_rejects(spark, base_dir), f"{out_dir}/rejects")
    return written.drop("received_at")


INGEST_QUOTE_FILES_SQL = _REASON_CTE + """
SELECT r.file_id, r.line_no, qf.symbol AS key, qf.topic,
       json_object('timestamp', sp[1], 'open', sp[2], 'high', sp[3], 'low', sp[4],
                   'close', sp[5], 'volume', sp[6])::VARCHAR AS value
FROM (SELECT *, string_split(line, ',') AS sp FROM r WHERE reason IS NULL) r
JOIN quote_files qf USING (file_id)
"""


def ingest_csv_files(spark: SparkSession, path: str, symbol, topic: str, out_dir: str) -> DataFrame:
    """Ingest raw CSV quote files landed under ``path`` for one symbol and topic.

    The files are scanned into numbered lines, tagged with ``symbol`` (a text
    or a Column), validated, published to ``topic`` in the Envelope folder
    ``<out_dir>/topics`` and quarantined to ``<out_dir>/rejects``. Returns the
    accepted messages (``path, line_no, key, topic, value``) as written.
    """
    lines = tag_symbol(scan_quote_lines(spark, path), symbol).withColumn("topic", F.lit(topic))
    parsed = parse_fields(lines)
    messages = quote_message_value(accepted_lines(parsed)).select(
        "path", "line_no", F.col("symbol").alias("key"), "topic", "value"
    )
    written = write_and_reload(spark, messages, f"{out_dir}/messages")
    write_topic_folder(_in_parts(written), f"{out_dir}/topics", ["path", "part"], ["line_no"], topic)
    write_table(rejected_lines(parsed).select("path", "line_no", "line", "reason"), f"{out_dir}/rejects")
    return written


def quotes_of_lines(lines: DataFrame) -> DataFrame:
    """Typed quotes of accepted file lines: lenient numbers, timestamp text kept."""
    parsed = accepted_lines(parse_fields(lines))
    return parsed.select("file_id", "line_no", "symbol", "received_at", *typed_quote_columns())


def lines_to_quotes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted CSV lines straight to typed quotes, written to a table and returned."""
    out_dir = out_dir or new_work_dir(spark, "typed_quotes")
    quotes = quotes_of_lines(_lines_with_files(spark, base_dir))
    return write_and_reload(spark, quotes, f"{out_dir}/quotes")


_LENIENT = r"""CASE WHEN regexp_full_match(regexp_replace(regexp_replace({x}, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''),
                                          '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(regexp_replace({x}, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS DOUBLE)
            ELSE 0.0 END"""


def lenient_sql(x: str) -> str:
    """DuckDB form of the lenient number rule, for reference SQL."""
    return _LENIENT.replace("{x}", x)


LINES_TO_QUOTES_SQL = _REASON_CTE + f"""
SELECT r.file_id, r.line_no, qf.symbol, qf.received_at, sp[1] AS timestamp,
       {lenient_sql('sp[2]')} AS open, {lenient_sql('sp[3]')} AS high, {lenient_sql('sp[4]')} AS low,
       {lenient_sql('sp[5]')} AS close, {lenient_sql('sp[6]')} AS volume
FROM (SELECT *, string_split(line, ',') AS sp FROM r WHERE reason IS NULL) r
JOIN quote_files qf USING (file_id)
"""
