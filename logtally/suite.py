"""The standard analyses, each run over a whole data set folder.

Every function takes ``(spark, folder)``, where ``folder`` holds the data
set's Parquet tables, reads what it needs, and returns a DataFrame; the
parameters are keyword arguments defaulting to :mod:`logtally.plans.defaults`.
Functions that must write files (reports, stored counts, shards, streaming
checkpoints) do so in a fresh folder under ``spark.checkpoint.dir`` and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.filters import interval_match_condition, outside_condition, pattern_condition
from logtally.operators.parse import parse_logs, parse_logs_layout
from logtally.plans import (
    approx,
    breakdowns,
    classify,
    events,
    hosts,
    incremental,
    jobs,
    params,
    quality,
    runs,
    stored,
    tasks,
    text,
)
from logtally.plans import defaults as D
from logtally.session import new_work_folder
from logtally.sinks.text import refuse_existing
from logtally.streaming import queries as streaming
from logtally.sources import lines as sources_lines
from logtally.sources.lines import read_lines
from logtally.sources.tables import read_log_lines, read_table


def logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed well-formed log rows of the data set, one per distinct line."""
    return parse_logs(read_log_lines(spark, folder))


def logs_where(spark: SparkSession, folder: str, where) -> DataFrame:
    """Typed rows meeting ``where``, filtered before the deduplicating exchange."""
    return parse_logs(read_log_lines(spark, folder), where=where)


def _hits(start: str, end: str, pattern: str, level: str | None = None):
    return interval_match_condition(start, end, pattern, level)


def _level_is(level: str):
    return F.col("level") == F.lit(level)


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Task 3 as a job: one ordered report file and a malformed-line side report; returns the rows."""
    work = new_work_folder(spark, "level-counts")
    return jobs.report_level_counts(read_log_lines(spark, folder), f"{work}/report", f"{work}/malformed")


def text_folder_task_reports(spark: SparkSession, folder: str, output: str, start: str = D.DAY_START,
                             end: str = D.DAY_END, pattern: str = D.LINE_PATTERN,
                             length_pattern: str = ".*[i].*") -> DataFrame:
    """All four tasks over a folder of text logs, their reports written below ``output``; returns the report lines."""
    return jobs.write_task_reports(read_lines(spark, folder), output, start, end, pattern, length_pattern)


def level_counts_side_report(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed lines per host and reason, read back from the report beside the level counts."""
    work = new_work_folder(spark, "level-counts")
    return jobs.malformed_beside_level_counts(read_log_lines(spark, folder), f"{work}/report", f"{work}/malformed")


def run_task_parameters_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return params.rejected_parameter_sets(read_table(spark, folder, "task_params"))


def matched_level_counts(spark: SparkSession, folder: str, start: str = D.START, end: str = D.END,
                         pattern: str = D.PATTERN) -> DataFrame:
    """Task 1 as a job: one ordered report file and a malformed-line side report; returns the rows."""
    work = new_work_folder(spark, "matched-level-counts")
    return jobs.report_matched_level_counts(read_log_lines(spark, folder), f"{work}/report",
                                            f"{work}/malformed", start, end, pattern)


def error_timeline(spark: SparkSession, folder: str, start: str = D.START, end: str = D.END,
                   pattern: str = D.PATTERN, level: str = D.LEVEL) -> DataFrame:
    """Task 2's first stage: the per-second counts kept as tab-separated text, read back."""
    work = new_work_folder(spark, "error-timeline")
    return jobs.timeline_tsv(logs_where(spark, folder, _hits(start, end, pattern, level)), f"{work}/timeline",
                             start, end, pattern, level)


def busiest_error_intervals(spark: SparkSession, folder: str, start: str = D.START, end: str = D.END,
                            pattern: str = D.PATTERN, level: str = D.LEVEL) -> DataFrame:
    """Task 2's ranking computed directly, without the kept intermediate file."""
    return tasks.busiest_error_intervals(logs_where(spark, folder, _hits(start, end, pattern, level)),
                                         start, end, pattern, level)


def error_intervals_by_width(spark: SparkSession, folder: str, start: str = D.START,
                             end: str = D.END, pattern: str = D.PATTERN, level: str = D.LEVEL,
                             bucket_seconds: int = D.BUCKET_SECONDS) -> DataFrame:
    return tasks.error_intervals_by_width(logs_where(spark, folder, _hits(start, end, pattern, level)),
                                          start, end, pattern, bucket_seconds, level)


def longest_matched_message(spark: SparkSession, folder: str,
                            pattern: str = D.LENGTH_PATTERN) -> DataFrame:
    """Task 4 as a job: one ordered report file and a malformed-line side report; returns the rows."""
    work = new_work_folder(spark, "longest-matched-message")
    return jobs.report_longest_matched_message(read_log_lines(spark, folder), f"{work}/report",
                                               f"{work}/malformed", pattern)


def level_counts_by_interval(spark: SparkSession, folder: str, start: str = D.START,
                             end: str = D.END, pattern: str = D.PATTERN,
                             bucket_seconds: int = D.BUCKET_SECONDS) -> DataFrame:
    return tasks.level_counts_by_interval(logs_where(spark, folder, _hits(start, end, pattern)),
                                          start, end, pattern, bucket_seconds)


def longest_pattern_instance(spark: SparkSession, folder: str,
                             pattern: str = D.INSTANCE_PATTERN) -> DataFrame:
    return tasks.longest_pattern_instance(logs_where(spark, folder, pattern_condition(pattern)), pattern)


def out_of_interval_counts(spark: SparkSession, folder: str, start: str = D.START,
                           end: str = D.END) -> DataFrame:
    return tasks.out_of_interval_counts(logs_where(spark, folder, outside_condition(start, end)), start, end)


def matched_share_by_level(spark: SparkSession, folder: str, start: str = D.START,
                           end: str = D.END, pattern: str = D.PATTERN) -> DataFrame:
    return tasks.matched_share_by_level(logs(spark, folder), start, end, pattern)


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "generator_runs")


def level_counts_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.level_counts_by_run(logs(spark, folder), _runs(spark, folder))


def daily_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return runs.daily_level_counts(logs(spark, folder), _runs(spark, folder))


def daily_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return runs.daily_count_revisions(parse_logs(read_log_lines(spark, folder), first_ingested=True), _runs(spark, folder))


def run_time_span(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_time_span(logs(spark, folder), _runs(spark, folder))


def run_duration_check(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_duration_check(logs(spark, folder), _runs(spark, folder))


def first_error_per_run(spark: SparkSession, folder: str, level: str = D.LEVEL) -> DataFrame:
    return runs.first_error_per_run(logs_where(spark, folder, _level_is(level)), _runs(spark, folder), level)


def run_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The run catalog, written as a table and read back."""
    catalog = runs.run_catalog(read_log_lines(spark, folder), _runs(spark, folder))
    return jobs.write_table(catalog, new_work_folder(spark, "run-catalog")).orderBy("run_id")


def cumulative_errors_by_run(spark: SparkSession, folder: str, level: str = D.LEVEL) -> DataFrame:
    return runs.cumulative_errors_by_run(logs_where(spark, folder, _level_is(level)), _runs(spark, folder),
                                         level)


def injected_pattern_share(spark: SparkSession, folder: str) -> DataFrame:
    return runs.injected_pattern_share(logs(spark, folder), _runs(spark, folder))


def run_level_mix_check(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_level_mix_check(logs(spark, folder), _runs(spark, folder))


def run_message_length_check(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_message_length_check(logs(spark, folder), _runs(spark, folder))


def run_symbol_range_check(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_symbol_range_check(logs(spark, folder), _runs(spark, folder))


def line_gaps(spark: SparkSession, folder: str, gap_ms: int = D.GAP_MS) -> DataFrame:
    return runs.line_gaps(logs(spark, folder), _runs(spark, folder), gap_ms)


def error_bursts(spark: SparkSession, folder: str, gap_ms: int = D.GAP_MS,
                 min_size: int = D.MIN_BURST) -> DataFrame:
    return runs.error_bursts(logs_where(spark, folder, _level_is(D.LEVEL)), _runs(spark, folder), gap_ms,
                             min_size)


def error_share_changes(spark: SparkSession, folder: str) -> DataFrame:
    return runs.error_share_changes(logs(spark, folder), _runs(spark, folder))


def error_incidents(spark: SparkSession, folder: str, linger_seconds: int = D.LINGER_SECONDS,
                    min_hosts: int = D.INCIDENT_HOSTS, min_size: int = D.MIN_BURST) -> DataFrame:
    bursts = error_bursts(spark, folder, min_size=min_size)
    return hosts.error_incidents(hosts.host_troubles(bursts, _runs(spark, folder), linger_seconds), min_hosts)


def host_clock_drift(spark: SparkSession, folder: str) -> DataFrame:
    typed = parse_logs(read_log_lines(spark, folder), first_ingested=True)
    return hosts.host_clock_drift(hosts.delivery_lags(typed, _runs(spark, folder)))


def level_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return runs.level_transitions(logs(spark, folder), _runs(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str,
                        threshold_seconds: float = D.LATE_SECONDS) -> DataFrame:
    typed = parse_logs(read_log_lines(spark, folder), first_ingested=True)
    return runs.late_arrival_report(typed, _runs(spark, folder), threshold_seconds)


def error_spike_detection(spark: SparkSession, folder: str) -> DataFrame:
    return runs.error_spike_detection(logs(spark, folder), _runs(spark, folder))


def layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows parsed by layout: the whole message after the dash, thread and logger."""
    return parse_logs_layout(read_log_lines(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine, written as its own table and read back."""
    quarantine = quality.quarantine_malformed_lines(read_log_lines(spark, folder))
    return jobs.write_table(quarantine, new_work_folder(spark, "quarantine"))


def malformed_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.malformed_line_report(read_log_lines(spark, folder))


def unknown_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_level_counts(logs(spark, folder))


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_lines(read_log_lines(spark, folder))


def shard_listing_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shard_listing_reconcile(read_log_lines(spark, folder),
                                           read_table(spark, folder, "shard_files"))


def shard_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shard_completeness_check(read_log_lines(spark, folder))


def multiline_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with the lines that continue them; lines that belong to no event are written aside."""
    parts = f"{new_work_folder(spark, 'multiline-events')}/parts"
    events.write_event_parts(read_log_lines(spark, folder), parts)
    return events.read_multiline_events(spark, parts)


def stack_trace_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Stack traces that recur, found in the events put together from their lines."""
    parts = f"{new_work_folder(spark, 'stack-traces')}/parts"
    events.write_event_parts(read_log_lines(spark, folder), parts)
    return events.stack_trace_groups(spark, parts)


def error_context_lines(spark: SparkSession, folder: str, start: str = D.DAY_START, end: str = D.DAY_END,
                        pattern: str = D.LINE_PATTERN, level: str = D.LEVEL,
                        context: int = D.CONTEXT_LINES) -> DataFrame:
    return events.error_context_lines(read_log_lines(spark, folder), start, end, pattern, level, context)


def dated_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The event table parted by day, written with its side tables and read back."""
    out = f"{new_work_folder(spark, 'dated-events')}/events"
    events.write_dated_events(read_log_lines(spark, folder), _runs(spark, folder), out)
    return events.read_dated_events(spark, out)


def task_params_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.task_params_validation(read_table(spark, folder, "task_params"))


def level_counts_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.level_counts_by_host(logs(spark, folder))


def longest_message_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.longest_message_by_host(logs(spark, folder))


def error_share_by_second(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.error_share_by_second(logs(spark, folder))


def message_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.message_length_histogram(logs(spark, folder))


def level_pivot_by_second(spark: SparkSession, folder: str, bucket_seconds: int = 1) -> DataFrame:
    return breakdowns.level_pivot_by_second(logs(spark, folder), bucket_seconds)


def host_error_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.host_error_ranking(logs(spark, folder))


def moving_error_average(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.moving_error_average(logs_where(spark, folder, _level_is(D.LEVEL)))


def longest_messages_topk(spark: SparkSession, folder: str, k: int = D.TOP_K) -> DataFrame:
    return breakdowns.longest_messages_topk(logs(spark, folder), k)


def busiest_error_intervals_topk(spark: SparkSession, folder: str, start: str = D.START,
                                 end: str = D.END, pattern: str = D.PATTERN, level: str = D.LEVEL,
                                 k: int = D.TOP_K) -> DataFrame:
    return breakdowns.busiest_error_intervals_topk(logs_where(spark, folder, _hits(start, end, pattern, level)),
                                                   start, end, pattern, level, k)


def busiest_error_seconds_per_host(spark: SparkSession, folder: str, start: str = D.START,
                                   end: str = D.END, pattern: str = D.PATTERN, level: str = D.LEVEL,
                                   k: int = D.TOP_K_PER_HOST) -> DataFrame:
    return breakdowns.busiest_error_seconds_per_host(
        logs_where(spark, folder, _hits(start, end, pattern, level)), start, end, pattern, level, k)


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.repeated_messages(logs(spark, folder))


def smallest_busy_bucket_width(spark: SparkSession, folder: str, start: str = D.START,
                               end: str = D.END, pattern: str = D.PATTERN, level: str = D.LEVEL,
                               threshold: int = D.BUSY_THRESHOLD) -> DataFrame:
    return breakdowns.smallest_busy_bucket_width(logs_where(spark, folder, _hits(start, end, pattern, level)),
                                                 start, end, pattern, level, threshold)


def parse_logs_layout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows parsed by layout, written with a quarantine of the lines that do not fit, read back."""
    out = new_work_folder(spark, "layout-tables")
    jobs.write_layout_tables(read_log_lines(spark, folder), out)
    return jobs.read_layout_rows(spark, out)


def thread_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.thread_counts(layout(spark, folder))


def logger_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.logger_counts(layout(spark, folder))


def top_message_words(spark: SparkSession, folder: str, k: int = D.TOP_WORDS) -> DataFrame:
    return text.top_message_words(layout(spark, folder), k)


def message_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index from words to lines, written as a table and read back."""
    out = f"{new_work_folder(spark, 'word-index')}/index"
    text.write_word_index(layout(spark, folder), out)
    return text.read_word_index(spark, out)


def unicode_message_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return text.unicode_message_lengths(layout(spark, folder))


def scan_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts that parse; the lines that do not are written aside with their place and text."""
    files = read_table(spark, folder, "count_files")
    jobs.write_table(stored.rejected_stored_counts(files), new_work_folder(spark, "rejected-counts"))
    return stored.scan_stored_counts(files)


def resort_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stored.resort_stored_counts(read_table(spark, folder, "count_files"))


def stale_level_reports(spark: SparkSession, folder: str) -> DataFrame:
    return stored.stale_level_reports(logs(spark, folder), read_table(spark, folder, "count_files"))


def refreshed_level_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The kept result files with stale level reports brought up to date, written below ``output`` and read back.

    Without ``output`` they go to a new folder under ``spark.checkpoint.dir``.
    """
    output = output or f"{new_work_folder(spark, 'refreshed-reports')}/files"
    refuse_existing(spark, output)
    stored.write_result_files(stored.refreshed_level_reports(logs(spark, folder), read_table(spark, folder, "count_files")),
                              output)
    return stored.read_result_files(spark, output)


def stored_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    return stored.stored_counts_merge(read_table(spark, folder, "count_files"))


def parse_logs_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed table and the quarantine, then read the typed table back."""
    out = new_work_folder(spark, "log-tables")
    jobs.write_log_tables(read_log_lines(spark, folder), out)
    return jobs.read_typed_logs(spark, out)


def scan_log_lines(spark: SparkSession, folder: str, root: str = D.LOG_ROOT) -> DataFrame:
    return sources_lines.scan_log_lines(read_log_lines(spark, folder), root)


def busiest_error_intervals_job(spark: SparkSession, folder: str, start: str = D.START,
                                end: str = D.END, pattern: str = D.PATTERN,
                                level: str = D.LEVEL) -> DataFrame:
    """Task 2 as a two-stage job with a kept per-second count file; returns the ranking."""
    work = new_work_folder(spark, "busiest-error-intervals")
    return jobs.report_busiest_error_intervals(logs_where(spark, folder, _hits(start, end, pattern, level)),
                                               f"{work}/timeline", f"{work}/ranking", start, end, pattern, level)


def level_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "level-report")
    jobs.report_level_counts(read_log_lines(spark, folder), f"{work}/levels", f"{work}/malformed")
    return jobs.report_lines(spark, f"{work}/levels")


def timeline_tsv_lines(spark: SparkSession, folder: str, start: str = D.START, end: str = D.END,
                       pattern: str = D.PATTERN, level: str = D.LEVEL, output: str | None = None) -> DataFrame:
    """The per-second counts kept as tab-separated text at ``output``, which must not exist; returns its lines."""
    output = output or f"{new_work_folder(spark, 'timeline')}/timeline"
    jobs.timeline_tsv(logs_where(spark, folder, _hits(start, end, pattern, level)), output, start, end, pattern, level)
    return jobs.report_lines(spark, output)


def export_csv(spark: SparkSession, folder: str, start: str = D.START, end: str = D.END,
               pattern: str = D.PATTERN) -> DataFrame:
    work = new_work_folder(spark, "export-csv")
    jobs.export_matched_level_counts_csv(logs_where(spark, folder, _hits(start, end, pattern)), f"{work}/csv",
                                         start, end, pattern)
    return jobs.report_lines(spark, f"{work}/csv")


def reshard_lines(spark: SparkSession, folder: str, max_lines: int = D.SHARD_LINES,
                  root: str = D.LOG_ROOT) -> DataFrame:
    work = new_work_folder(spark, "reshard")
    lines = sources_lines.scan_log_lines(read_log_lines(spark, folder), root)
    return jobs.reshard(lines, f"{work}/shards", max_lines)


def run_task_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stored parameter set; results are written per set, rejected sets with their reason."""
    work = new_work_folder(spark, "task-parameters")
    params.write_task_parameter_runs(logs(spark, folder), read_table(spark, folder, "task_params"),
                                     f"{work}/results", f"{work}/rejected")
    return params.read_task_parameter_runs(spark, f"{work}/results")


def approx_distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_messages(logs(spark, folder))


def approx_message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_message_length_quantiles(logs(spark, folder))


def approx_busiest_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_busiest_seconds(logs_where(spark, folder, _level_is(D.LEVEL)))


def sampled_level_shares(spark: SparkSession, folder: str, fraction: float = D.SAMPLE_FRACTION,
                         seed: int = D.SAMPLE_SEED) -> DataFrame:
    return approx.sampled_level_shares(read_log_lines(spark, folder), fraction, seed)


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    typed = parse_logs(read_log_lines(spark, folder), first_ingested=True)
    return approx.ingest_lag_quantiles(typed, _runs(spark, folder))


def incremental_level_counts(spark: SparkSession, folder: str, runs_count: int = 3) -> DataFrame:
    """Count the whole table in ``runs_count`` incremental runs over delivery time; returns the totals."""
    state = new_work_folder(spark, "incremental-level-counts")
    lines = read_log_lines(spark, folder)
    for cutoff in incremental.ingest_cutoffs(lines, runs_count):
        incremental.incremental_level_counts_run(lines, state, cutoff)
    return incremental.incremental_level_totals(spark, state)


def level_summary_upsert(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Merge the table in ``batches`` hash-split batches (the first one twice); returns the summary."""
    state = new_work_folder(spark, "level-summary")
    lines = read_log_lines(spark, folder)
    part = F.pmod(F.xxhash64("path", "offset", "ingested_at"), F.lit(batches))
    order = [0] + list(range(batches))
    for i in order:
        incremental.level_summary_upsert_batch(lines.where(part == F.lit(i)), state)
    return incremental.level_summary(spark, state)


def _stream_run(spark: SparkSession, label: str, start) -> tuple[str, str]:
    work = new_work_folder(spark, label)
    query = start(f"{work}/checkpoint", f"{work}/output")
    query.awaitTermination()
    return work, f"{work}/output"


def streaming_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    lines = streaming.stream_table(spark, folder, "log_lines")
    _, out = _stream_run(spark, "stream-level-counts",
                         lambda ck, out: streaming.start_level_counts(lines, ck, out))
    return streaming.level_counts_result(spark, out)


def streaming_error_timeline(spark: SparkSession, folder: str, start: str = D.START, end: str = D.END,
                             pattern: str = D.PATTERN, level: str = D.LEVEL) -> DataFrame:
    lines = streaming.stream_table(spark, folder, "log_lines")
    _, out = _stream_run(spark, "stream-error-timeline", lambda ck, out: streaming.start_error_timeline(
        lines, ck, out, start, end, pattern, level))
    return streaming.error_timeline_result(spark, out)


def streaming_busiest_error_intervals(spark: SparkSession, folder: str, start: str = D.START,
                                      end: str = D.END, pattern: str = D.PATTERN,
                                      level: str = D.LEVEL) -> DataFrame:
    lines = streaming.stream_table(spark, folder, "log_lines")
    _, out = _stream_run(spark, "stream-busiest", lambda ck, out: streaming.start_busiest_error_intervals(
        lines, ck, out, start, end, pattern, level))
    return streaming.busiest_error_intervals_result(spark, out)


def streaming_typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    lines = streaming.stream_table(spark, folder, "log_lines")
    _, out = _stream_run(spark, "stream-typed", lambda ck, out: streaming.start_typed_ingest(lines, ck, out))
    return streaming.typed_ingest_result(spark, out)


def streaming_shard_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    listing = streaming.stream_table(spark, folder, "shard_files")
    _, out = _stream_run(spark, "stream-shards", lambda ck, out: streaming.start_shard_file_ingest(
        listing, lambda: read_log_lines(spark, folder), ck, out))
    return streaming.shard_file_ingest_result(spark, out)


def streaming_dedup_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    lines = streaming.stream_table(spark, folder, "log_lines")
    _, out = _stream_run(spark, "stream-dedup", lambda ck, out: streaming.start_dedup_deliveries(lines, ck, out))
    return streaming.dedup_deliveries_result(spark, out)


def streaming_ingest_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    lines = streaming.stream_table(spark, folder, "log_lines")
    _, out = _stream_run(spark, "stream-minutes", lambda ck, out: streaming.start_ingest_minute_counts(
        lines, ck, out))
    return streaming.ingest_minute_counts_result(spark, out)


def streaming_error_alerts(spark: SparkSession, folder: str, threshold: int = D.ALERT_THRESHOLD) -> DataFrame:
    lines = streaming.stream_table(spark, folder, "log_lines")
    _, out = _stream_run(spark, "stream-alerts", lambda ck, out: streaming.start_error_alerts(
        lines, lambda: _runs(spark, folder), ck, out, threshold))
    return streaming.error_alerts_result(spark, out)


def streaming_late_drop_counts(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    lines = streaming.stream_table(spark, folder, "log_lines")
    runs_table = _runs(spark, folder)
    _, out = _stream_run(spark, "stream-late", lambda ck, out: streaming.start_late_drop_counts(
        lines, runs_table, ck, out, lateness))
    return streaming.late_drop_counts_result(spark, out)


def streaming_error_sessions(spark: SparkSession, folder: str, gap: str = "5 seconds") -> DataFrame:
    lines = streaming.stream_table(spark, folder, "log_lines")
    runs_table = _runs(spark, folder)
    _, out = _stream_run(spark, "stream-sessions", lambda ck, out: streaming.start_error_sessions(
        lines, runs_table, ck, out, gap))
    return streaming.error_sessions_result(spark, out)


def injected_line_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return classify.injected_line_classifier(logs(spark, folder), _runs(spark, folder))
