"""Ingestion properties: every line has one outcome, messages round-trip, raw files scan in order."""

from __future__ import annotations

import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.functions.codec import parse_members, quote_value
from tickflow.operators.ingest import parse_fields
from tickflow.plans.ingest import ingest_lines
from tickflow.schemas import QUOTE_FIELDS
from tickflow.sources.lines import scan_quote_lines

FIELD_TEXT = st.text(alphabet=st.sampled_from(list("0123456789.,-+ $eAé\r\"")), max_size=12)
LINES = st.lists(
    st.one_of(FIELD_TEXT, st.lists(FIELD_TEXT, min_size=5, max_size=8).map(",".join)),
    min_size=1, max_size=30,
)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _lines_df(spark, lines):
    rows = [(1, i + 1, line, "sym ", "prices") for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id long, line_no int, line string, symbol string, topic string")


@SETTINGS
@given(lines=LINES)
def test_every_line_accepted_or_rejected_once(spark, lines):
    messages, rejects = ingest_lines(_lines_df(spark, lines))
    accepted = {r.line_no for r in messages.collect()}
    rejected = {r.line_no for r in rejects.collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == set(range(1, len(lines) + 1))


def _java_split(line: str) -> list[str]:
    """Split at commas and drop trailing empty fields (an empty line keeps one field)."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(lines=LINES)
def test_fields_match_plain_split(spark, lines):
    got = {r.line_no: r for r in parse_fields(_lines_df(spark, lines)).collect()}
    for i, line in enumerate(lines):
        fields = _java_split(line)
        r = got[i + 1]
        assert r.n_fields == len(fields)
        assert [r[f"f{k}"] for k in range(6)] == (fields + [None] * 6)[:6]


def test_messages_round_trip(spark):
    lines = ["2017-01-03, 10 ,12,9,11\r,100", "2017-01-04,é1,$5,,1.2.3,7,extra"]
    messages, _ = ingest_lines(_lines_df(spark, lines[:1]))
    row = messages.collect()[0]
    assert row.key == "sym " and row.topic == "prices"
    assert list(json.loads(row.value).items()) == list(
        zip(QUOTE_FIELDS, ["2017-01-03", " 10 ", "12", "9", "11\r", "100"]))
    decoded = messages.select(*quote_value(parse_members("value", QUOTE_FIELDS))).collect()[0]
    assert (decoded.open, decoded.high, decoded.low, decoded.close, decoded.volume) == (10.0, 12.0, 9.0, 11.0, 100.0)


def test_scan_raw_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("Date,Open,High,Low,Close,Volume\r\n2017-01-03,10,12,9,11,100\r\n\n2017-01-04,1,2,3,4,5\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write("2017-01-05,1,2,3,4,5")
    rows = scan_quote_lines(spark, folder).withColumn("name", F.element_at(F.split("path", "/"), -1)).collect()
    got = sorted((r.name, r.line_no, r.line) for r in rows)
    assert got == [
        ("a.csv", 1, "Date,Open,High,Low,Close,Volume\r"),
        ("a.csv", 2, "2017-01-03,10,12,9,11,100\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "2017-01-04,1,2,3,4,5"),
        ("b.csv", 1, "2017-01-05,1,2,3,4,5"),
    ]


def test_ingest_raw_files_for_one_symbol(spark):
    from tickflow.plans.ingest import ingest_csv_files
    from tickflow.sources.topics import read_topic_folder

    folder = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "orcl.csv"), "w", newline="") as f:
        f.write("Date,Open,High,Low,Close,Volume\n2017-01-03,10,12,9,11,100\n2017-01-04,11,14\n")
    written = ingest_csv_files(spark, folder, "orcl", "prices", out)
    assert [(r.line_no, r.key, r.topic) for r in written.collect()] == [(2, "orcl", "prices")]
    topic = read_topic_folder(spark, f"{out}/topics").collect()
    assert [(r.topic, r.key) for r in topic] == [("prices", "orcl")]
    rejects = sorted((r.line_no, r.reason) for r in spark.read.parquet(f"{out}/rejects").collect())
    assert rejects == [(1, "alphabetic"), (3, "short_row")]


def test_symbol_from_each_file_name(spark):
    from tickflow.operators.ingest import tag_symbol

    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("orcl", "msft"):
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as f:
            f.write("2017-01-03,10,12,9,11,100\n")
    lines = scan_quote_lines(spark, folder)
    from_name = F.regexp_extract(F.col("path"), r"([^/]+)\.csv$", 1)
    tagged = tag_symbol(lines, from_name).select("symbol", "line").collect()
    assert sorted(r.symbol for r in tagged) == ["msft", "orcl"]
    fixed = tag_symbol(lines, "ORCL").select("symbol").distinct().collect()
    assert [r.symbol for r in fixed] == ["ORCL"]


def test_lines_of_a_file_read_in_many_splits(spark, tmp_path):
    """Line numbers don't depend on how a file is split; any of the three line ends counts if asked for."""
    from tickflow.sources.lines import scan_quote_lines

    lines = [f"{k}," + "x" * (k % 50) for k in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.csv").write_bytes(b"a\r\n\nb\rc\x85d\x0ce")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 4
        rows = scan_quote_lines(spark, str(tmp_path / "a.csv"))
        assert [r.line for r in rows.orderBy("line_no").collect()] == lines
        assert sorted(r.line_no for r in rows.collect()) == list(range(1, 3001))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = scan_quote_lines(spark, str(tmp_path / "b.csv"), None).orderBy("line_no").collect()
    assert [r.line[:1] for r in got] == ["a", "", "b", "c"]
