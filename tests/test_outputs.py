"""Written outputs: stats messages, signal text lines and topic folders read back as produced."""

from __future__ import annotations

import datetime as dt
import json
import math

from tickflow.plans import flagship
from tickflow.sources.paths import is_directory, remove_folder
from tickflow.sources.topics import read_topic_folder

STATS_MEMBERS = ["lastTimestamp", "meanHigh", "meanLow", "meanOpen", "meanClose", "meanVolume", "lastClose"]


def test_stat_messages_encode_hourly_summaries(spark, small_dir, tmp_path):
    out = str(tmp_path / "stats")
    msgs = flagship.quotes_to_stat_messages(spark, small_dir, out_dir=out).toPandas()
    hourly = flagship.hourly_quote_stats(spark, small_dir).toPandas()
    assert len(msgs) == len(hourly)
    by_key = {(r.symbol, r.hour_start): r for r in hourly.itertuples()}
    for r in msgs.itertuples():
        value = json.loads(r.value)
        assert list(value) == STATS_MEMBERS
        h = by_key[(r.key, r.hour_start)]
        assert value["lastTimestamp"] == h.last_timestamp
        for member, col in [("meanHigh", "mean_high"), ("meanLow", "mean_low"), ("meanOpen", "mean_open"),
                            ("meanClose", "mean_close"), ("meanVolume", "mean_volume"), ("lastClose", "last_close")]:
            assert math.isclose(value[member], getattr(h, col), rel_tol=1e-12)
    topic = read_topic_folder(spark, f"{out}/topics")
    assert topic.filter("topic = 'stats'").count() == len(msgs)


def _java_style(text: str, x: float) -> bool:
    if math.isinf(x):
        return text == ("Infinity" if x > 0 else "-Infinity")
    if x != 0 and (abs(x) < 1e-3 or abs(x) >= 1e7):
        mantissa, _, exponent = text.partition("E")
        return "." in mantissa and exponent.lstrip("-").isdigit()
    return "E" not in text and "." in text


def test_signal_lines_follow_java_number_format(spark, small_dir, tmp_path):
    out = str(tmp_path / "lines")
    rows = flagship.signal_lines_from_quotes(spark, small_dir, out_dir=out).toPandas()
    signals = flagship.quotes_to_signals(spark, small_dir).toPandas()
    assert len(rows) == len(signals)
    expected = {(r.symbol, r.trade_day): r for r in signals.itertuples()}
    for r in rows.itertuples():
        ts, sym, close, delta, action = r.line.split(",")
        s = expected[(r.symbol, r.trade_day)]
        assert (ts, sym, action) == (s.timestamp, s.symbol, s.action)
        for text, value in [(close, s.last_close), (delta, s.delta)]:
            assert _java_style(text, float(text)), text
            assert math.isclose(float(text), value, rel_tol=1e-6) or float(text) == value
    written = spark.read.text(f"{out}/text").count()
    assert written == len(rows)


def test_stage_three_lines(spark, small_dir):
    from tickflow.plans import messages

    lines = messages.signal_lines_from_stat_messages(spark, small_dir).toPandas()
    signals = messages.signals_from_stat_messages(spark, small_dir).toPandas()
    assert len(lines) == len(signals)
    expected = {(r.symbol, r.period): r for r in signals.itertuples()}
    for r in lines.itertuples():
        ts, sym, close, delta, action = r.line.split(",")
        s = expected[(r.symbol, r.period)]
        assert (ts, action) == (s.timestamp, s.action)
        assert math.isclose(float(close), s.last_close, rel_tol=1e-12)
        assert float(delta) == s.delta or math.isclose(float(delta), s.delta, rel_tol=1e-12)


def test_merged_lines_carry_one_label(spark, small_dir):
    from tickflow.plans import messages

    lines = messages.merged_signal_lines_as_written(spark, small_dir, label="QQZX").toPandas()
    signals = messages.merged_signals_as_written(spark, small_dir, label="QQZX").toPandas()
    assert len(lines) == len(signals)
    assert all(line.split(",")[1] == "QQZX" for line in lines.line)


def test_command_line_runner(spark, small_dir, tmp_path):
    from tickflow.__main__ import main

    out = main(["flagship.quotes_to_signals", small_dir, str(tmp_path / "signals")])
    written = spark.read.parquet(out)
    assert written.count() == flagship.quotes_to_signals(spark, small_dir).count()
    assert written.columns == ["symbol", "trade_day", "timestamp", "last_close", "statistic", "delta", "action"]


def test_topic_folder_positions_never_repeat_across_writes(spark, tmp_path):
    from pyspark.sql import functions as F

    from tickflow.sources.topics import write_topic_folder

    folder = str(tmp_path / "topic")
    first = spark.createDataFrame([(f"k{i % 3}", f"v{i}") for i in range(40)], "key string, value string").repartition(4)
    second = spark.createDataFrame([(f"k{i % 5}", f"w{i}") for i in range(25)], "key string, value string")
    write_topic_folder(first, folder, ["key"], ["value"], "stats")
    write_topic_folder(second, folder, ["key"], ["value"], "stats", write=1)
    before = {tuple(r) for r in read_topic_folder(spark, folder).drop("msg_time").collect()}
    write_topic_folder(second, folder, ["key"], ["value"], "stats", write=1)  # a repeated write keeps its positions
    assert {tuple(r) for r in read_topic_folder(spark, folder).drop("msg_time").collect()} == before
    rows = read_topic_folder(spark, folder)
    assert rows.count() == 65
    assert rows.select("topic", "partition", "offset").distinct().count() == 65
    max_first = rows.filter(F.col("value").startswith("v")).agg(F.max("offset")).collect()[0][0]
    min_second = rows.filter(F.col("value").startswith("w")).agg(F.min("offset")).collect()[0][0]
    assert min_second > max_first


def test_positions_do_not_depend_on_how_rows_are_dealt(spark, small_dir, tmp_path):
    from tickflow.plans.flagship import quotes_to_stat_messages
    from tickflow.plans.ingest import ingest_quote_files
    from tickflow.plans.replay import republish_quotes

    def positions(job, partitions: int) -> set[tuple]:
        out = f"{tmp_path}/{job.__name__}-{partitions}"
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            job(spark, small_dir, out_dir=out)
            columns = "topic", "partition", "offset", "key", "value"
            return {tuple(r) for r in spark.read.parquet(f"{out}/topics").select(*columns).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)

    for job in (republish_quotes, ingest_quote_files, quotes_to_stat_messages):
        once = positions(job, 3)
        assert once == positions(job, 13)
        assert len({r[:3] for r in once}) == len(once) > 0


def test_one_task_sends_a_key_in_order(spark):
    from pyspark.sql import functions as F

    from tickflow.plans.replay import in_key_order

    messages = spark.range(4000).select(((F.col("id") * 7919) % 4000).alias("offset"), F.concat(F.lit("k"), F.col("id") % 9).alias("key"))
    tasks: dict[str, list[tuple[int, int]]] = {}
    for r in in_key_order(messages).withColumn("task", F.spark_partition_id()).collect():
        tasks.setdefault(r.key, []).append((r.task, r.offset))
    assert len(tasks) == 9
    for sent in tasks.values():
        assert len({task for task, _ in sent}) == 1 and sent == sorted(sent)


def test_published_lines_follow_upload_and_line_order(spark, tmp_path):
    """Lines stored in many files in any order are published per symbol by upload time, then line."""
    from pyspark.sql import functions as F

    from tickflow import schemas
    from tickflow.plans.ingest import ingest_quote_files

    day = [dt.datetime(2026, 3, d) for d in (1, 2, 3)]
    files = [(7, "a.csv", "aaa", "prices", day[2]), (8, "b.csv", "aaa", "prices", day[0]), (9, "c.csv", "bbb", "prices", day[1])]
    lines = [(f, n, f"2026-03-02 10:00:00,1,2,1,{f},{n}") for f in (7, 8, 9) for n in range(1, 60)]
    lines.append((99, 1, "a line of an unknown file"))
    spark.createDataFrame(files, schemas.QUOTE_FILES).write.parquet(f"{tmp_path}/quote_files.parquet")
    (spark.createDataFrame(lines, schemas.QUOTE_LINES).repartition(12, F.xxhash64("line"))
     .write.parquet(f"{tmp_path}/quote_lines.parquet"))
    ingest_quote_files(spark, str(tmp_path), str(tmp_path / "out"))
    rows = read_topic_folder(spark, str(tmp_path / "out/topics")).orderBy("offset").collect()
    got = {k: [(int(v["close"]), int(v["volume"])) for v in (json.loads(r.value) for r in rows if r.key == k)]
           for k in ("aaa", "bbb")}
    assert got == {"aaa": [(f, n) for f in (8, 7) for n in range(1, 60)], "bbb": [(9, n) for n in range(1, 60)]}
    assert [r.file_id for r in spark.read.parquet(str(tmp_path / "out/rejects")).collect()] == [99]


def test_remove_folder(spark, tmp_path):
    path = f"{tmp_path}/made"
    spark.range(3).write.parquet(path)
    remove_folder(spark, path)
    remove_folder(spark, path)
    assert not is_directory(spark, path)
