"""Turn raw delivered lines into typed log rows.

A delivered line is a row ``(path, offset, host, value, ...)``. The collector
may deliver one line several times, so a line is identified by its
``(path, offset)`` and kept once.

Token rule: trailing spaces (U+0020 only) are removed, then the text is split
on single spaces; inner empty tokens stay. Token 0 is the time, token 2 the
level and the last token the message. A line is well-formed when something is
left after trimming, it has at least three tokens and its time matches
``HH:mm:ss.SSS`` with hours 00-23.

All expressions are built-in functions, and a line is parsed before the
deduplicating shuffle so that the exchange carries only the columns a query
reads (Catalyst prunes the rest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import (
    DOTALL,
    LAYOUT_PATTERN,
    TIME_PATTERN,
    code_points,
    time_to_ms,
)

LINE_KEY = ("path", "offset")

# Offsets are split into chunks of this many bytes for work in file order.
OFFSET_CHUNK_BITS = 20

# Reasons for which a line is not a well-formed log event, in the order tested.
MALFORMED_REASONS = ("empty", "too_few_tokens", "bad_time")

TYPED_COLUMNS = ("path", "offset", "host", "time", "time_ms", "level", "message", "message_length")
QUARANTINE_COLUMNS = ("path", "offset", "host", "value", "reason")
LAYOUT_COLUMNS = ("path", "offset", "time", "time_ms", "thread", "level", "logger", "message",
                  "message_length")


def _trimmed(value: Column) -> Column:
    # rtrim without a character set removes U+0020 only; tabs and "\r" stay.
    return F.rtrim(value)


def malformed_reason(value: Column) -> Column:
    """The first reason for which a line is malformed, NULL when it is well-formed."""
    t = _trimmed(value)
    spaces = F.length(t) - F.length(F.translate(t, " ", ""))
    return (F.when(t == "", F.lit("empty"))
            .when(spaces < 2, F.lit("too_few_tokens"))
            .when(~F.substring_index(t, " ", 1).rlike(TIME_PATTERN), F.lit("bad_time")))


def token_time(value: Column) -> Column:
    """Token 0 of a line."""
    return F.substring_index(_trimmed(value), " ", 1)


def token_level(value: Column) -> Column:
    """Token 2 of a line (a thread name holding a space shifts it)."""
    return F.substring_index(F.substring_index(_trimmed(value), " ", 3), " ", -1)


def token_message(value: Column) -> Column:
    """The last token of a line: only the last word of the message."""
    return F.substring_index(_trimmed(value), " ", -1)


def _present(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [n for n in names if n in df.columns]


def _dedup(df: DataFrame, key: Sequence[str] | None, earliest: str | None = None) -> DataFrame:
    """Keep one row per line. With ``earliest``, that column becomes its least value.

    Deduplication is on the key alone, so a query that reads few parsed
    columns still has the others pruned below the exchange. Keys are nearly
    unique (redeliveries are rare and land in other files), so Spark's
    sort-based aggregation of the key is the right strategy: it spills
    gracefully where a hash table of every line would not fit.
    """
    if not key:
        return df
    if earliest is None:
        return df.dropDuplicates(list(key))
    if df.isStreaming:
        raise ValueError("the earliest delivery of a line is not defined on a stream")
    others = [c for c in df.columns if c not in key and c != earliest]
    return df.groupBy(*key).agg(*[F.any_value(c).alias(c) for c in others],
                                F.min(earliest).alias(earliest))


def parse_logs(lines: DataFrame, on_malformed: str = "drop",
               dedup_key: Sequence[str] | None = LINE_KEY,
               first_ingested: bool = False, where: Column | None = None) -> DataFrame:
    """Typed log rows ``(path, offset, host, time, time_ms, level, message, message_length)``.

    ``on_malformed`` is ``"drop"`` (malformed lines are left out; see
    :func:`quarantine_lines`), ``"keep"`` (they stay, with NULL fields and their
    ``reason``) or ``"fail"`` (reading a parsed field of one raises an error).
    ``dedup_key`` names the columns identifying a line; ``None`` keeps every
    row (for plain text files, where each line is read once).
    With ``first_ingested`` the result also carries ``ingested_at``, the
    earliest delivery time of the line.
    ``where`` is a condition on the typed columns applied before the
    deduplicating exchange, so that only the lines a query keeps are shuffled
    (Catalyst cannot push such a filter below the deduplication itself).
    """
    if on_malformed not in ("drop", "keep", "fail"):
        raise ValueError(f"on_malformed must be drop, keep or fail, got {on_malformed!r}")
    value = F.col("value")
    reason = malformed_reason(value)
    passthrough = _present(lines, ["path", "offset", "host"])
    if first_ingested:
        passthrough.append("ingested_at")
    if on_malformed == "fail":
        ok = F.when(reason.isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed log line: "), value)))
        fields = [F.when(ok, token_time(value)).alias("time"),
                  F.when(ok, token_level(value)).alias("level"),
                  F.when(ok, token_message(value)).alias("message")]
        rows = lines.select(*passthrough, *fields)
    elif on_malformed == "keep":
        fields = [F.when(reason.isNull(), token_time(value)).alias("time"),
                  F.when(reason.isNull(), token_level(value)).alias("level"),
                  F.when(reason.isNull(), token_message(value)).alias("message"),
                  reason.alias("reason")]
        rows = lines.select(*passthrough, *fields)
    else:
        # Filter before the shuffle: every delivery of a line holds the same text.
        rows = (lines.where(reason.isNull())
                .select(*passthrough, token_time(value).alias("time"),
                        token_level(value).alias("level"), token_message(value).alias("message")))
    rows = rows.select("*", time_to_ms(F.col("time")).alias("time_ms"),
                       code_points(F.col("message")).alias("message_length"))
    if where is not None:
        rows = rows.where(where)
    rows = _dedup(rows, dedup_key if dedup_key and set(dedup_key) <= set(rows.columns) else None,
                  "ingested_at" if first_ingested else None)
    out = [c for c in passthrough if c != "ingested_at"]
    out += ["time", "time_ms", "level", "message", "message_length"]
    if on_malformed == "keep":
        out.append("reason")
    if first_ingested:
        out.append("ingested_at")
    return rows.select(*out)


def quarantine_lines(lines: DataFrame, dedup_key: Sequence[str] | None = LINE_KEY) -> DataFrame:
    """Malformed lines ``(path, offset, host, value, reason)``, one row per line, value untrimmed."""
    reason = malformed_reason(F.col("value"))
    rows = (lines.where(reason.isNotNull())
            .select(*_present(lines, ["path", "offset", "host"]), "value", reason.alias("reason")))
    key = dedup_key if dedup_key and set(dedup_key) <= set(rows.columns) else None
    return _dedup(rows, key)


def malformed_counts(lines: DataFrame, by: Sequence[str] = ("host",),
                     dedup_key: Sequence[str] | None = LINE_KEY) -> DataFrame:
    """Number of malformed lines per ``by`` columns and reason: ``(*by, reason, n)``."""
    return (quarantine_lines(lines, dedup_key)
            .groupBy(*by, "reason").agg(F.count(F.lit(1)).alias("n")))


def _layout(value: Column, group: int) -> Column:
    return F.regexp_extract(value, DOTALL + LAYOUT_PATTERN, group)


def layout_fits(value: Column) -> Column:
    """True when a line follows the layout and its time is well-formed."""
    return value.rlike(DOTALL + LAYOUT_PATTERN) & _layout(value, 1).rlike(TIME_PATTERN)


def layout_fields(value: Column) -> dict[str, Column]:
    """The text fields of a line that follows the layout; ``logger`` is NULL for lines written without one."""
    return {"time": _layout(value, 1), "thread": _layout(value, 2), "level": _layout(value, 3),
            "logger": F.nullif(_layout(value, 4), F.lit("")), "message": _layout(value, 5)}


def parse_logs_layout(lines: DataFrame, dedup_key: Sequence[str] | None = LINE_KEY) -> DataFrame:
    """Parse lines by their layout; the message is the whole text after the dash.

    Columns ``(path, offset, [host,] time, time_ms, thread, level, logger, message,
    message_length)``; ``logger`` is NULL for lines written without one. Lines that
    do not fit the layout are left out.
    """
    value = F.col("value")
    passthrough = _present(lines, ["path", "offset", "host"])
    rows = (lines.where(layout_fits(value))
            .select(*passthrough, *[field.alias(name) for name, field in layout_fields(value).items()]))
    key = dedup_key if dedup_key and set(dedup_key) <= set(rows.columns) else None
    rows = _dedup(rows, key)
    return rows.select(*passthrough, "time", time_to_ms(F.col("time")).alias("time_ms"),
                       "thread", "level", "logger", "message",
                       code_points(F.col("message")).alias("message_length"))


def distinct_lines(lines: DataFrame, dedup_key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per delivered line, whatever its content: ``(path, offset, host, value)``."""
    return _dedup(lines.select(*_present(lines, [*dedup_key, "host"]), "value"), dedup_key)


def first_deliveries(lines: DataFrame, *columns: str | Column, by: Sequence[str] = ("path",)) -> DataFrame:
    """One row per line as first delivered: ``(*by, chunk, offset, *columns)``.

    ``chunk`` is the line's megabyte of its file. All lines of a chunk lie in one
    partition, so that windows and aggregates over a chunk need no further shuffle.
    """
    keys = [*by, "chunk", "offset"]
    named = lines.select(*by, F.shiftright("offset", OFFSET_CHUNK_BITS).alias("chunk"), "offset",
                         F.struct(*columns).alias("_line"), "ingested_at")
    return (named.repartition(*keys[:-1]).groupBy(*keys).agg(F.min_by("_line", "ingested_at").alias("_line"))
            .select(*keys, "_line.*"))
