"""Each analysis against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math

import pytest

from tests.helpers import data_dir, duck
from logtally import suite
from logtally.plans import approx, breakdowns, events, incremental, jobs, quality, runs, stored, tasks, text
from logtally.sources import lines as source_lines
from logtally.streaming import queries as streaming

CASES = {
    "level_counts": (suite.level_counts, tasks.LEVEL_COUNTS_SQL),
    "matched_level_counts": (suite.matched_level_counts, tasks.MATCHED_LEVEL_COUNTS_SQL),
    "error_timeline": (suite.error_timeline, tasks.ERROR_TIMELINE_SQL),
    "busiest_error_intervals": (suite.busiest_error_intervals, tasks.BUSIEST_ERROR_INTERVALS_SQL),
    "busiest_error_intervals_job": (suite.busiest_error_intervals_job, tasks.BUSIEST_ERROR_INTERVALS_SQL),
    "error_intervals_by_width": (suite.error_intervals_by_width, tasks.ERROR_INTERVALS_BY_WIDTH_SQL),
    "longest_matched_message": (suite.longest_matched_message, tasks.LONGEST_MATCHED_MESSAGE_SQL),
    "level_counts_by_interval": (suite.level_counts_by_interval, tasks.LEVEL_COUNTS_BY_INTERVAL_SQL),
    "longest_pattern_instance": (suite.longest_pattern_instance, tasks.LONGEST_PATTERN_INSTANCE_SQL),
    "out_of_interval_counts": (suite.out_of_interval_counts, tasks.OUT_OF_INTERVAL_COUNTS_SQL),
    "matched_share_by_level": (suite.matched_share_by_level, tasks.MATCHED_SHARE_BY_LEVEL_SQL),
    "level_counts_by_run": (suite.level_counts_by_run, runs.LEVEL_COUNTS_BY_RUN_SQL),
    "daily_level_counts": (suite.daily_level_counts, runs.DAILY_LEVEL_COUNTS_SQL),
    "run_time_span": (suite.run_time_span, runs.RUN_TIME_SPAN_SQL),
    "first_error_per_run": (suite.first_error_per_run, runs.FIRST_ERROR_PER_RUN_SQL),
    "run_duration_check": (suite.run_duration_check, runs.RUN_DURATION_CHECK_SQL),
    "run_catalog": (suite.run_catalog, runs.RUN_CATALOG_SQL),
    "cumulative_errors_by_run": (suite.cumulative_errors_by_run, runs.CUMULATIVE_ERRORS_BY_RUN_SQL),
    "injected_pattern_share": (suite.injected_pattern_share, runs.INJECTED_PATTERN_SHARE_SQL),
    "run_level_mix_check": (suite.run_level_mix_check, runs.RUN_LEVEL_MIX_CHECK_SQL),
    "run_message_length_check": (suite.run_message_length_check, runs.RUN_MESSAGE_LENGTH_CHECK_SQL),
    "run_symbol_range_check": (suite.run_symbol_range_check, runs.RUN_SYMBOL_RANGE_CHECK_SQL),
    "line_gaps": (lambda s, f: suite.line_gaps(s, f, gap_ms=20), runs.LINE_GAPS_SQL.replace("> 1000", "> 20")),
    "error_bursts": (lambda s, f: suite.error_bursts(s, f, gap_ms=1000, min_size=3),
                     runs.ERROR_BURSTS_SQL.replace(">= 20", ">= 3")),
    "level_transitions": (suite.level_transitions, runs.LEVEL_TRANSITIONS_SQL),
    "late_arrival_report": (suite.late_arrival_report, runs.LATE_ARRIVAL_REPORT_SQL),
    "error_spike_detection": (suite.error_spike_detection, runs.ERROR_SPIKE_DETECTION_SQL),
    "quarantine_malformed_lines": (suite.quarantine_malformed_lines, quality.QUARANTINE_MALFORMED_LINES_SQL),
    "malformed_line_report": (suite.malformed_line_report, quality.MALFORMED_LINE_REPORT_SQL),
    "unknown_level_counts": (suite.unknown_level_counts, quality.UNKNOWN_LEVEL_COUNTS_SQL),
    "redelivered_lines": (suite.redelivered_lines, quality.REDELIVERED_LINES_SQL),
    "shard_listing_reconcile": (suite.shard_listing_reconcile, quality.SHARD_LISTING_RECONCILE_SQL),
    "shard_completeness_check": (suite.shard_completeness_check, quality.SHARD_COMPLETENESS_CHECK_SQL),
    "stale_level_reports": (suite.stale_level_reports, stored.STALE_LEVEL_REPORTS_SQL),
    "multiline_events": (suite.multiline_events, events.MULTILINE_EVENTS_SQL),
    "dated_event_log": (suite.dated_event_log, events.DATED_EVENT_LOG_SQL),
    "error_share_changes": (suite.error_share_changes, runs.ERROR_SHARE_CHANGES_SQL),
    "daily_count_revisions": (suite.daily_count_revisions, runs.DAILY_COUNT_REVISIONS_SQL),
    "stack_trace_groups": (suite.stack_trace_groups, events.STACK_TRACE_GROUPS_SQL),
    "error_context_lines": (suite.error_context_lines, events.ERROR_CONTEXT_LINES_SQL),
    "refreshed_level_reports": (suite.refreshed_level_reports, stored.REFRESHED_LEVEL_REPORTS_SQL),
    "message_word_index": (suite.message_word_index, text.MESSAGE_WORD_INDEX_SQL),
    "level_counts_by_host": (suite.level_counts_by_host, breakdowns.LEVEL_COUNTS_BY_HOST_SQL),
    "longest_message_by_host": (suite.longest_message_by_host, breakdowns.LONGEST_MESSAGE_BY_HOST_SQL),
    "error_share_by_second": (suite.error_share_by_second, breakdowns.ERROR_SHARE_BY_SECOND_SQL),
    "message_length_histogram": (suite.message_length_histogram, breakdowns.MESSAGE_LENGTH_HISTOGRAM_SQL),
    "level_pivot_by_second": (suite.level_pivot_by_second, breakdowns.LEVEL_PIVOT_BY_SECOND_SQL),
    "host_error_ranking": (suite.host_error_ranking, breakdowns.HOST_ERROR_RANKING_SQL),
    "moving_error_average": (suite.moving_error_average, breakdowns.MOVING_ERROR_AVERAGE_SQL),
    "longest_messages_topk": (suite.longest_messages_topk, breakdowns.LONGEST_MESSAGES_TOPK_SQL),
    "busiest_error_intervals_topk": (suite.busiest_error_intervals_topk,
                                     breakdowns.BUSIEST_ERROR_INTERVALS_TOPK_SQL),
    "busiest_error_seconds_per_host": (suite.busiest_error_seconds_per_host,
                                       breakdowns.BUSIEST_ERROR_SECONDS_PER_HOST_SQL),
    "repeated_messages": (suite.repeated_messages, breakdowns.REPEATED_MESSAGES_SQL),
    "smallest_busy_bucket_width": (suite.smallest_busy_bucket_width, breakdowns.SMALLEST_BUSY_BUCKET_WIDTH_SQL),
    "thread_counts": (suite.thread_counts, text.THREAD_COUNTS_SQL),
    "logger_counts": (suite.logger_counts, text.LOGGER_COUNTS_SQL),
    "top_message_words": (suite.top_message_words, text.TOP_MESSAGE_WORDS_SQL),
    "unicode_message_lengths": (suite.unicode_message_lengths, text.UNICODE_MESSAGE_LENGTHS_SQL),
    "parse_logs_layout": (suite.parse_logs_layout_rows, text.PARSE_LOGS_LAYOUT_SQL),
    "scan_stored_counts": (suite.scan_stored_counts, stored.SCAN_STORED_COUNTS_SQL),
    "resort_stored_counts": (suite.resort_stored_counts, stored.RESORT_STORED_COUNTS_SQL),
    "stored_counts_merge": (suite.stored_counts_merge, stored.STORED_COUNTS_MERGE_SQL),
    "parse_logs": (suite.parse_logs_table, jobs.PARSE_LOGS_SQL),
    "scan_log_lines": (suite.scan_log_lines, source_lines.SCAN_LOG_LINES_SQL),
    "level_report_lines": (suite.level_report_lines, jobs.LEVEL_REPORT_LINES_SQL),
    "timeline_tsv_lines": (suite.timeline_tsv_lines, jobs.TIMELINE_TSV_LINES_SQL),
    "export_csv": (suite.export_csv, jobs.EXPORT_CSV_SQL),
    "approx_busiest_seconds": (suite.approx_busiest_seconds, approx.APPROX_BUSIEST_SECONDS_SQL),
    "incremental_level_counts": (suite.incremental_level_counts, tasks.LEVEL_COUNTS_SQL),
    "level_summary_upsert": (suite.level_summary_upsert, incremental.LEVEL_SUMMARY_SQL),
    "streaming_level_counts": (suite.streaming_level_counts, tasks.LEVEL_COUNTS_SQL),
    "streaming_error_timeline": (suite.streaming_error_timeline, tasks.ERROR_TIMELINE_SQL),
    "streaming_busiest_error_intervals": (suite.streaming_busiest_error_intervals,
                                          tasks.BUSIEST_ERROR_INTERVALS_SQL),
    "streaming_typed_ingest": (suite.streaming_typed_ingest, jobs.PARSE_LOGS_SQL),
    "streaming_shard_file_ingest": (suite.streaming_shard_file_ingest, streaming.SHARD_FILE_INGEST_SQL),
    "streaming_dedup_deliveries": (suite.streaming_dedup_deliveries, streaming.DEDUP_DELIVERIES_SQL),
    "streaming_ingest_minute_counts": (suite.streaming_ingest_minute_counts, streaming.INGEST_MINUTE_COUNTS_SQL),
    "streaming_error_alerts": (lambda s, f: suite.streaming_error_alerts(s, f, threshold=3),
                               streaming.ERROR_ALERTS_SQL.replace(">= 100", ">= 3")),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_set(records):
    return sorted((norm(tuple(r)) for r in records), key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    run, sql = CASES[name]
    got = as_set(run(spark, data_dir(scale)).collect())
    want = as_set(duck(scale).execute(sql).fetchall())
    assert got == want
