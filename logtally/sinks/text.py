"""Text sinks for results: reports, stored counts, CSV exports and shards.

Reports are small aggregated results (one row per level, or at most one per
second of the day). They are sorted in a distributed way and then funnelled
into one writer task, which keeps the global order inside the one file.
Writers refuse an existing path; nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_text(df: DataFrame, sep: str) -> Column:
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists, on whatever storage it names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
        raise FileExistsError(path)


def write_report(df: DataFrame, path: str, sep: str = ", ", single_file: bool = True,
                 order_by: Sequence[str | Column] | None = None) -> None:
    """Write rows as ``key<sep>value`` lines: no header, no quoting, no escaping.

    With ``single_file`` the result is one ordered part file, sorted inside its
    one writer task (use it only for bounded results, never raw lines). The
    write fails when ``path`` exists.
    """
    text = _as_text(df, sep).alias("value")
    if single_file:
        one = df.repartition(1)
        lines = (one.sortWithinPartitions(*order_by) if order_by else one).select(text)
    else:
        lines = (df.orderBy(*order_by) if order_by else df).select(text)
    lines.write.mode("errorifexists").text(path)


def _csv_field(c: Column) -> Column:
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str | Column] | None = None) -> None:
    """Write rows as one RFC 4180 CSV file with a header line.

    A field holding a comma, a double quote, a carriage return or a line feed
    is quoted with inner quotes doubled; other fields are written as they are.
    """
    order = list(order_by) if order_by else list(df.columns)
    header = df.sparkSession.createDataFrame([(",".join(df.columns),)], "_line string")
    head = header.select(F.lit(0).alias("_part"), *[F.lit(None).alias(c) for c in df.columns], "_line")
    body = df.select(F.lit(1).alias("_part"), *df.columns,
                     F.concat_ws(",", *[_csv_field(F.col(c)) for c in df.columns]).alias("_line"))
    (head.unionByName(body, allowMissingColumns=True).repartition(1)
     .sortWithinPartitions("_part", *order)
     .select(F.col("_line").alias("value"))
     .write.mode("errorifexists").text(path))


def numbered_lines(files: DataFrame, name: Column) -> DataFrame:
    """The lines of whole texts in ``value``, numbered from 1, beside the column ``name``: ``(name, line_no, line)``."""
    parts = F.split(F.col("value"), "\n", -1)
    body = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(name, F.posexplode(body).alias("pos", "line")).select(
        files.select(name).columns[0], (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of small text files with their place: ``(file, line_no, line)``.

    Each file is read whole, so use it for reports (bounded results), not logs.
    Only ``\\n`` ends a line; a ``\\r`` stays in the line's text.
    """
    return numbered_lines(spark.read.text(path, wholetext=True), F.col("_metadata.file_path").alias("file"))
