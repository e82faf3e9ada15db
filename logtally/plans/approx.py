"""Approximate and sampled analyses.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are mergeable aggregates: each map task builds one per group and
only the sketches cross the exchange, so even a group holding most of the
lines costs one small state per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import second_label
from logtally.operators.aggregates import count_rows
from logtally.operators.parse import parse_logs
from logtally.operators.runs import attach_runs, event_time, seconds_between
from logtally.plans import defaults as D
from logtally.plans.sql import LOGS_WITH, sql_str

QUANTILES = (0.5, 0.9, 0.99)

# Relative standard deviation of the distinct-count sketch (well inside a 5 % error).
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most N / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_messages(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct messages per level: ``(level, distinct_estimate)``."""
    return (logs.groupBy("level")
            .agg(F.approx_count_distinct("message", rsd).cast("double").alias("distinct_estimate"))
            .orderBy("level"))


def _quantile_rows(df: DataFrame, by: str, value: str, name: str) -> DataFrame:
    qs = list(QUANTILES)
    agg = df.groupBy(by).agg(F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return (agg.select(by, F.explode(pairs).alias("p"))
            .select(by, F.col("p.q").alias("q"), F.col("p.v").alias(name)))


def approx_message_length_quantiles(logs: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length per level."""
    rows = _quantile_rows(logs.select("level", F.col("message_length").cast("long").alias("m")),
                          "level", "m", "length")
    return rows.select("level", "q", F.col("length").cast("long").alias("length")).orderBy("level", "q")


def approx_busiest_seconds(logs: DataFrame, level: str = D.LEVEL, share: float = 0.001) -> DataFrame:
    """Seconds of the day holding at least ``share`` of all ``level`` lines: ``(bucket, n_estimate)``.

    A day has at most 86,400 seconds, so the per-second counts are computed
    exactly with a partial aggregate (cheaper than a frequency sketch, and its
    error is zero); the total is a window over those bounded rows.
    """
    per_second = (logs.where(F.col("level") == F.lit(level))
                  .groupBy(second_label(F.col("time")).alias("bucket")).agg(count_rows().alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return (per_second.withColumn("_total", total)
            .where(F.col("n") >= F.col("_total") * F.lit(share))
            .select("bucket", F.col("n").alias("n_estimate")).orderBy(F.col("n_estimate").desc(), "bucket"))


def sampled_lines(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each line kept independently with probability ``fraction``; the same seed keeps the same lines.

    The draw is a hash of the line's path, offset and the seed, so every
    delivery of a line gets the same draw and the sample can be taken before
    the deduplicating exchange, which then moves only the sample.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    draw = (F.xxhash64("path", "offset", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
            / F.lit(float(1 << 53)))
    return lines.where(draw < F.lit(fraction))


def sampled_level_shares(lines: DataFrame, fraction: float = D.SAMPLE_FRACTION,
                         seed: int = D.SAMPLE_SEED) -> DataFrame:
    """Per-level line counts estimated from a Bernoulli sample: ``(level, sampled, estimate)``."""
    sample = parse_logs(sampled_lines(lines, fraction, seed))
    return (sample.groupBy("level").agg(count_rows().alias("sampled"))
            .withColumn("estimate", F.col("sampled") / F.lit(float(fraction))).orderBy("level"))


def ingest_lag_quantiles(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Approximate quantiles of delivery lag per host: ``(host, q, lag_seconds)``.

    ``logs`` must carry ``ingested_at``, each line's earliest delivery.
    """
    rows = attach_runs(logs.select("path", "host", "time_ms", "ingested_at"), runs)
    lag = seconds_between(event_time(F.col("time_ms"), F.col("started_at")), F.col("ingested_at"))
    return (_quantile_rows(rows.select("host", lag.alias("lag")), "host", "lag", "lag_seconds")
            .orderBy("host", "q"))


# Reference SQL (DuckDB): exact per-second counts over the share threshold.
APPROX_BUSIEST_SECONDS_SQL = LOGS_WITH + f""", c AS (
  SELECT substr(time, 1, 8) AS bucket, count(*) AS n FROM logs WHERE level = {sql_str(D.LEVEL)} GROUP BY bucket)
SELECT bucket, n AS n_estimate FROM c WHERE n >= (SELECT sum(n) FROM c) * 0.001
ORDER BY n_estimate DESC, bucket"""
