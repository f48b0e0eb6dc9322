"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tickflow.plans import activity, count_batches, flagship, ingest, messages, monitoring

# Jobs that only build a plan (the others write outputs when called).
PLAN_ONLY = [
    flagship.hourly_quote_stats, flagship.daily_rollup, flagship.daily_rollup_as_written,
    flagship.previous_statistic, flagship.signal_deltas, flagship.quotes_to_signals,
    flagship.quotes_to_signals_as_written, flagship.signal_threshold_sweep, flagship.signal_counts_by_action,
    flagship.signal_action_changes, flagship.signal_backtest_returns,
    ingest.parse_quote_fields, ingest.quote_line_rejects, ingest.reject_counts_by_file,
    messages.decode_quote_messages, messages.quote_message_rejects, messages.decode_stat_messages,
    messages.stat_message_rejects, messages.subscribe_price_topics, messages.topic_partition_positions,
    messages.partition_stats_as_written, messages.messages_to_signals, messages.merged_signals_as_written,
    messages.signal_lines_from_stat_messages, count_batches.count_batch_stats,
    monitoring.latest_quote_per_symbol, monitoring.late_quotes, monitoring.quote_range_violations,
    monitoring.replayed_quotes, monitoring.symbol_case_variants, monitoring.symbol_daily_activity,
    monitoring.period_gaps, monitoring.approx_distinct_symbols_per_hour,
    monitoring.approx_volume_quantiles_per_symbol,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_ONLY, ids=[j.__name__ for j in PLAN_ONLY])
def test_no_pair_joins_and_no_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                      "FlatMapGroupsInPandas", "MapInPandas"):
        assert forbidden not in plan, forbidden


def test_flagship_filters_at_the_scan_and_aggregates_before_shuffling(spark, small_dir):
    plan = _plan(flagship.quotes_to_signals(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "ReadSchema: struct<seq:bigint,symbol:string,event_time:timestamp,timestamp:string,open:double," in plan
    scan_side = plan[plan.rindex("Exchange"):]
    assert "partial_" in scan_side, "the first shuffle must carry partial aggregates"


def test_narrow_reports_read_only_their_columns(spark, small_dir):
    late = _plan(monitoring.late_quotes(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,symbol:string,event_time:timestamp>" in late
    activity = _plan(monitoring.symbol_daily_activity(spark, small_dir))
    assert "ReadSchema: struct<symbol:string,event_time:timestamp,high:double,low:double,volume:double>" in activity


def test_topic_selection_reaches_the_scan(spark, small_dir):
    plan = _plan(messages.stats_of_topic(spark, small_dir, "stats"))
    assert "EqualTo(topic,stats)" in plan


def test_count_batches_keep_their_number_of_tasks(spark, small_dir):
    """The quotes that are sorted for their positions are shuffled once, into a fixed number of partitions."""
    plan = _plan(count_batches.count_batch_stats(spark, small_dir))
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_messages_are_parsed_once(spark, small_dir):
    """Besides the parse, only a value that holds a bracket is read again, to check that it is one object."""
    assert _plan(messages.decode_quote_messages(spark, small_dir)).count("from_json(") == 2


def test_volatility_shuffles_quotes_once_besides_their_copies(spark, small_dir):
    """One shuffle finds copies, without the time as text, and one deals the clean quotes to their slots."""
    plan = _plan(activity.rolling_volatility(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "min(struct(seq, seq" in plan and "struct(seq, seq#0L, timestamp" not in plan


def test_one_shuffle_serves_join_and_window(spark, small_dir):
    """With no side small enough to broadcast, whole quotes are shuffled once before the window."""
    from tickflow.plans import count_batches, monitoring

    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for job in (monitoring.late_quotes, count_batches.count_batch_stats):
            plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
            window = next(k for k, line in enumerate(plan) if "Window" in line)
            join = next(k for k, line in enumerate(plan) if "SortMergeJoin" in line)
            assert window < join and not [line for line in plan[window:join] if "Exchange" in line]
        plan = messages.partition_stats_as_written(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
