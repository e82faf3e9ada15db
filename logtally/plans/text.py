"""Analyses of the line layout: threads, loggers, words and character widths.

``layout`` is the table made by
:func:`logtally.operators.parse.parse_logs_layout`, whose message is the whole
text after the dash and which carries thread and logger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import code_points, utf8_bytes, utf16_units
from logtally.operators.aggregates import count_rows
from logtally.operators.ordering import top_k
from logtally.plans import defaults as D
from logtally.plans.sql import LAYOUT_WITH, time_ms_sql

# Rows of the word index are read in groups of about this size.
INDEX_GROUP_BYTES = 8 << 20


def thread_counts(layout: DataFrame) -> DataFrame:
    """Lines per thread and level: ``(thread, level, n)``; a thread name keeps its spaces."""
    return layout.groupBy("thread", "level").agg(count_rows().alias("n")).orderBy("thread", "level")


def logger_counts(layout: DataFrame) -> DataFrame:
    """Lines per logger and level: ``(logger, level, n)``; lines without a logger share a NULL group."""
    return layout.groupBy("logger", "level").agg(count_rows().alias("n")).orderBy("logger", "level")


def _words(layout: DataFrame, *columns: str) -> DataFrame:
    return (layout.select(*columns, F.explode(F.split(F.col("message"), "[ \t]+")).alias("word"))
            .where(F.col("word") != ""))


def write_word_index(layout: DataFrame, output: str) -> None:
    """Write which lines hold each word, and how often, as a table sorted by word.

    Rows are dealt to files by word, path and offset: a lookup opens the few files and
    reads the few pages whose range holds the word, and a very frequent word spreads over
    many files. Refuses an existing path.
    """
    counted = _words(layout, "path", "offset").groupBy("path", "offset", "word").agg(count_rows().alias("n"))
    order = ["word", "path", "offset"]
    (counted.select(*order, "n").repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("errorifexists").option("parquet.block.size", INDEX_GROUP_BYTES).parquet(output))


def read_word_index(spark: SparkSession, output: str, word: str | None = None) -> DataFrame:
    """The index, or the lines that hold one word exactly: ``(word, path, offset, n)``."""
    index = spark.read.schema("word string, path string, offset long, n long").parquet(output)
    return index if word is None else index.where(F.col("word") == F.lit(word))


def top_message_words(layout: DataFrame, k: int = D.TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words of whole messages: ``(position, word, n)``.

    Words are the non-empty pieces between runs of spaces and tabs, compared
    exactly. Counting is a partial aggregate per word, then a distributed
    take-ordered of ``k`` rows.
    """
    counts = _words(layout).groupBy("word").agg(count_rows().alias("n"))
    return (top_k(counts, [F.col("n").desc(), F.col("word")], k)
            .select("position", "word", "n").orderBy("position"))


def unicode_message_lengths(layout: DataFrame) -> DataFrame:
    """Messages holding a character above U+007F, measured three ways."""
    msg = F.col("message")
    return (layout.where(msg.rlike("[^\\x00-\\x7F]"))
            .select("path", "offset", code_points(msg).alias("code_points"),
                    utf16_units(msg).alias("utf16_units"), utf8_bytes(msg).alias("utf8_bytes"))
            .orderBy("path", "offset"))


# Reference SQL (DuckDB) of the analyses above, with the standard parameters.
THREAD_COUNTS_SQL = LAYOUT_WITH + """SELECT thread, level, count(*) AS n FROM layout
GROUP BY thread, level ORDER BY thread, level"""

LOGGER_COUNTS_SQL = LAYOUT_WITH + """SELECT logger, level, count(*) AS n FROM layout
GROUP BY logger, level ORDER BY logger, level"""

TOP_MESSAGE_WORDS_SQL = LAYOUT_WITH + f""", w AS (
  SELECT unnest(regexp_split_to_array(message, '[ \t]+')) AS word FROM layout),
c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word)
SELECT position, word, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word) AS position, word, n FROM c)
WHERE position <= {D.TOP_WORDS} ORDER BY position"""

MESSAGE_WORD_INDEX_SQL = LAYOUT_WITH + """, w AS (
  SELECT unnest(regexp_split_to_array(message, '[ \t]+')) AS word, path, "offset" FROM layout)
SELECT word, path, "offset", count(*) AS n FROM w WHERE word <> '' GROUP BY ALL"""

UNICODE_MESSAGE_LENGTHS_SQL = LAYOUT_WITH + """SELECT path, "offset", CAST(length(message) AS BIGINT) AS code_points,
  CAST(length(message) + length(regexp_replace(message, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS BIGINT)
    AS utf16_units,
  CAST(strlen(message) AS BIGINT) AS utf8_bytes
FROM layout WHERE regexp_matches(message, '[^\\x00-\\x7F]') ORDER BY path, 2"""

PARSE_LOGS_LAYOUT_SQL = LAYOUT_WITH + f"""SELECT path, "offset", time, {time_ms_sql('time')} AS time_ms, thread,
  level, logger, message, CAST(length(message) AS BIGINT) AS message_length
FROM layout ORDER BY path, 2"""
