"""Column expressions shared by the parsers and the analyses.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed time of day: HH:mm:ss.SSS with hours 00-23 and exactly
# three fraction digits. Unlike "$", "\z" never matches before a final line break.
TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"

# The logback layout of a line: time, [thread], level (padded with spaces),
# an optional logger, a dash and the message. Groups: time, thread, level,
# logger, message.
LAYOUT_PATTERN = r"^(\d{2}:\d{2}:\d{2}\.\d{3}) \[(.*?)\] (\S+) +(?:(\S+) )??- (.*)$"

# Java flag that lets "." match carriage returns and other line separators,
# so a message keeps its trailing "\r" instead of being cut before it.
DOTALL = "(?s)"

MS_PER_SECOND = 1_000
MS_PER_DAY = 86_400_000

# The four levels that the log generator writes.
STANDARD_LEVELS = ("DEBUG", "ERROR", "INFO", "WARN")

_TIME_RE = re.compile(TIME_PATTERN.removesuffix(r"\z"), re.ASCII)


def parse_time_param(text: str, name: str = "time") -> int:
    """Milliseconds since midnight of an ``HH:mm:ss.SSS`` parameter.

    Raises ``ValueError`` for anything that the log-line time rule rejects,
    including surrounding white space.
    """
    if not isinstance(text, str) or _TIME_RE.fullmatch(text) is None:
        raise ValueError(f"{name} must be HH:mm:ss.SSS with hours 00-23, got {text!r}")
    return (int(text[0:2]) * 3_600_000 + int(text[3:5]) * 60_000
            + int(text[6:8]) * 1_000 + int(text[9:12]))


def time_to_ms(time: Column) -> Column:
    """Milliseconds since midnight of an ``HH:mm:ss.SSS`` string, NULL when invalid."""
    ms = (F.substring(time, 1, 2).cast("long") * 3_600_000
          + F.substring(time, 4, 2).cast("long") * 60_000
          + F.substring(time, 7, 2).cast("long") * 1_000
          + F.substring(time, 10, 3).cast("long"))
    return F.when(time.rlike(TIME_PATTERN), ms)


def seconds_label(seconds: Column) -> Column:
    """``HH:mm:ss`` label of a whole number of seconds after midnight."""
    return F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("int"),
        ((seconds % 3600) / 60).cast("int"),
        (seconds % 60).cast("int"),
    )


def second_label(time: Column) -> Column:
    """Cut the milliseconds off an ``HH:mm:ss.SSS`` time, without rounding."""
    return F.substring(time, 1, 8)


def bucket_start_seconds(time_ms: Column, bucket_seconds: int) -> Column:
    """Start second of the ``bucket_seconds`` wide bucket holding ``time_ms``, aligned to midnight."""
    width_ms = MS_PER_SECOND * bucket_seconds
    return F.floor(time_ms / F.lit(width_ms)).cast("long") * F.lit(bucket_seconds)


def bucket_label(time_ms: Column, bucket_seconds: int) -> Column:
    """``HH:mm:ss`` label of the bucket of ``bucket_seconds`` seconds holding ``time_ms``."""
    return seconds_label(bucket_start_seconds(time_ms, bucket_seconds))


def utf16_units(text: Column) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count two."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text).cast("long")


def utf8_bytes(text: Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(text).cast("long")


def file_name(path: Column) -> Column:
    """The part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """The part of a path before its last slash, empty when it has none."""
    return F.regexp_extract(path, DOTALL + "^(.*)/", 1)


def is_data_file(path: Column) -> Column:
    """True for files whose name starts with neither ``_`` nor a dot (not markers or checksums)."""
    name = file_name(path)
    return ~(name.startswith("_") | name.startswith("."))


def run_id_from_path(path: Column) -> Column:
    """Run id taken from the ``run-<digits>`` segment of a shard path, NULL when absent."""
    digits = F.regexp_extract(path, r"(?:^|/)run-(\d+)(?:/|$)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def time_of_day_ms(ts: Column) -> Column:
    """Milliseconds since midnight of a timestamp's wall-clock time."""
    return (F.hour(ts).cast("long") * 3_600_000
            + F.minute(ts).cast("long") * 60_000
            + F.floor(F.date_part(F.lit("SECOND"), ts) * 1000).cast("long"))


def pattern_found(text: Column, pattern: Column) -> Column:
    """Does the row's own pattern occur in the text? Unlike ``regexp_like``, it keeps the last pattern compiled."""
    return F.regexp_instr(text, pattern) > 0


def start_of_minute(ts: Column) -> Column:
    """A timestamp without zone cut to its minute, without passing through the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.minute(ts), F.lit(0))


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal of a Python datetime, independent of any time zone setting."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))
