"""The chunked order-dependent helpers against plain whole-group windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from logtally.operators.sequences import consecutive_pairs, join_close_spans, running_count


def data(spark):
    rng = random.Random(3)
    # Invented rows: three groups, one much larger, times with ties and gaps across many chunks.
    out = [(g, rng.randrange(0, 5000), i, rng.random() < 0.3)
           for i, g in enumerate([1] * 400 + [2] * 30 + [3] * 1)]
    return spark.createDataFrame(out, "g long, t long, k long, flag boolean")


def test_pairs_match_lag(spark):
    df = data(spark)
    w = Window.partitionBy("g").orderBy("t", "k")
    want = sorted(tuple(r) for r in df.select("g", F.lag("t").over(w).alias("pt"), F.lag("k").over(w).alias("pk"),
                                              "t", "k").where(F.col("pk").isNotNull()).collect())
    got = consecutive_pairs(df, ["g"], ["t", "k"], [F.floor(F.col("t") / 100)], ["t", "k"])
    assert sorted(tuple(r) for r in got.select("g", "prev_t", "prev_k", "t", "k").collect()) == want


def test_close_spans_match_a_plain_scan(spark):
    df = data(spark)
    want = []
    for g, times in df.groupBy("g").agg(F.sort_array(F.collect_list("t"))).collect():
        spans = [[times[0], times[0], 0]]
        for t in times:
            if t - spans[-1][1] > 7:
                spans.append([t, t, 0])
            spans[-1][1:] = [t, spans[-1][2] + 1]
        want += [(g, *span) for span in spans]
    points = df.select("g", F.floor(F.col("t") / 100).alias("c"), F.col("t").alias("start"), F.col("t").alias("end"),
                       F.lit(1).alias("n"))
    got = join_close_spans(join_close_spans(points, ["g", "c"], 7), ["g"], 7)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_running_count_matches_window(spark):
    df = data(spark)
    w = Window.partitionBy("g").orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0)
    want = sorted(tuple(r) for r in df.select("k", F.sum(F.col("flag").cast("long")).over(w).alias("c")).collect())
    got = running_count(df, ["g"], ["t", "k"], [F.floor(F.col("t") / 100)], F.col("flag"), "c")
    assert sorted(tuple(r) for r in got.select("k", "c").collect()) == want
