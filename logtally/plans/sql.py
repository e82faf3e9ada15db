"""Reference SQL (DuckDB) of the line parser, shared by the analyses' reference queries.

The views are named after the tables (``log_lines``, ``generator_runs``, ...).
``LOGS_WITH`` opens a ``WITH`` clause that defines ``lines`` (one row per
distinct line), ``classified`` (tokens and the malformed reason) and ``logs``
(the typed well-formed rows); a query appends more CTEs after a comma or its
final ``SELECT``.
"""

from __future__ import annotations

TIME_SQL_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def time_ms_sql(time: str) -> str:
    """Milliseconds since midnight of an ``HH:mm:ss.SSS`` column."""
    return (f"(TRY_CAST(substr({time}, 1, 2) AS BIGINT) * 3600000"
            f" + TRY_CAST(substr({time}, 4, 2) AS BIGINT) * 60000"
            f" + TRY_CAST(substr({time}, 7, 2) AS BIGINT) * 1000"
            f" + TRY_CAST(substr({time}, 10, 3) AS BIGINT))")


def seconds_label_sql(seconds: str) -> str:
    """``HH:mm:ss`` of a number of seconds after midnight."""
    return f"printf('%02d:%02d:%02d', ({seconds}) // 3600, (({seconds}) % 3600) // 60, ({seconds}) % 60)"


def bucket_sql(time_ms: str, bucket_seconds: int) -> str:
    """``HH:mm:ss`` label of the bucket of ``bucket_seconds`` holding ``time_ms``."""
    start = f"(({time_ms}) // {1000 * bucket_seconds}) * {bucket_seconds}"
    return seconds_label_sql(start)


LINES_CTE = """lines AS (
  SELECT path, "offset", any_value(host) AS host, any_value(value) AS value,
         min(ingested_at) AS ingested_at
  FROM log_lines GROUP BY path, "offset")"""

# The same with host and value of the earliest delivery, should deliveries differ.
FIRST_LINES_CTE = """lines AS (
  SELECT path, "offset", arg_min(host, ingested_at) AS host, arg_min(value, ingested_at) AS value,
         min(ingested_at) AS ingested_at
  FROM log_lines GROUP BY path, "offset")"""

CLASSIFIED_CTE = f"""tokens AS (
  SELECT *, rtrim(value, ' ') AS t, string_split(rtrim(value, ' '), ' ') AS toks FROM lines),
classified AS (
  SELECT path, "offset", host, value, ingested_at,
    CASE WHEN t = '' THEN 'empty'
         WHEN len(toks) < 3 THEN 'too_few_tokens'
         WHEN NOT regexp_full_match(toks[1], '{TIME_SQL_PATTERN}') THEN 'bad_time' END AS reason,
    toks[1] AS time, toks[3] AS level, toks[len(toks)] AS message
  FROM tokens)"""

LOGS_CTE = f"""logs AS (
  SELECT path, "offset", host, time, {time_ms_sql('time')} AS time_ms, level, message,
         CAST(length(message) AS BIGINT) AS message_length, ingested_at
  FROM classified WHERE reason IS NULL)"""

LOGS_WITH = "WITH " + ",\n".join([LINES_CTE, CLASSIFIED_CTE, LOGS_CTE]) + "\n"

# Layout parse: the message is the whole text after the dash.
LAYOUT_SQL_PATTERN = r"^(\d{2}:\d{2}:\d{2}\.\d{3}) \[(.*?)\] (\S+) +(?:(\S+) )??- (.*)$"

LAYOUT_CTE = f"""layout AS (
  SELECT path, "offset", host,
    regexp_extract(value, {sql_str(LAYOUT_SQL_PATTERN)}, 1) AS time,
    regexp_extract(value, {sql_str(LAYOUT_SQL_PATTERN)}, 2) AS thread,
    regexp_extract(value, {sql_str(LAYOUT_SQL_PATTERN)}, 3) AS level,
    nullif(regexp_extract(value, {sql_str(LAYOUT_SQL_PATTERN)}, 4), '') AS logger,
    regexp_extract(value, {sql_str(LAYOUT_SQL_PATTERN)}, 5) AS message
  FROM lines
  WHERE regexp_matches(value, {sql_str(LAYOUT_SQL_PATTERN)})
    AND regexp_full_match(regexp_extract(value, {sql_str(LAYOUT_SQL_PATTERN)}, 1), '{TIME_SQL_PATTERN}'))"""

LAYOUT_WITH = "WITH " + ",\n".join([LINES_CTE, LAYOUT_CTE]) + "\n"

# Run of a line: digits of its path's run-<digits> segment, kept when the run is known.
RUNS_CTE = """runlogs AS (
  SELECT l.*, r.host AS run_host, r.started_at,
    (hour(r.started_at) * 3600000 + minute(r.started_at) * 60000
     + CAST(floor(date_part('microsecond', r.started_at) / 1000) AS BIGINT)) AS start_ms,
    r.run_id
  FROM (SELECT *, TRY_CAST(regexp_extract(path, '(?:^|/)run-([0-9]+)(?:/|$)', 1) AS BIGINT) AS rid FROM logs) l
  JOIN generator_runs r ON l.rid = r.run_id)"""
