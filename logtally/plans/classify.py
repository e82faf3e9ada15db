"""Learning to tell messages with an injected pattern instance from random ones.

Labels come from the data itself: a message is positive when it holds a
match of its run's configured pattern. Features are hashed character
trigrams plus the message length, and a logistic regression is trained with
Spark ML (distributed gradient aggregation). Lines are split into training
and held-out sets by a hash of their path and offset, so the split does not
depend on partitioning and is the same on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import pattern_found
from logtally.operators.aggregates import count_if, count_rows
from logtally.operators.runs import attach_runs

FEATURE_BITS = 16


def labelled_messages(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Messages of runs with a pattern: ``(path, offset, message, length, label, held_out)``."""
    settings = runs.where(F.col("pattern").isNotNull()).select("run_id", "pattern")
    rows = attach_runs(logs.select("path", "offset", "message", "message_length"), settings, ["pattern"])
    draw = F.pmod(F.xxhash64("path", "offset"), F.lit(10))
    return rows.select(
        "path", "offset",
        F.regexp_extract_all(F.col("message"), F.lit("(?s)."), 0).alias("chars"),
        F.col("message_length").cast("double").alias("length"),
        pattern_found(F.col("message"), F.col("pattern")).cast("double").alias("label"),
        (draw < 2).alias("held_out"))


def classifier_pipeline() -> Pipeline:
    """Character trigrams, hashed, plus length, into a logistic regression."""
    return Pipeline(stages=[
        NGram(n=3, inputCol="chars", outputCol="trigrams"),
        HashingTF(inputCol="trigrams", outputCol="grams", numFeatures=1 << FEATURE_BITS),
        VectorAssembler(inputCols=["grams", "length"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=1e-4),
    ])


def train_injected_line_classifier(logs: DataFrame, runs: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """The fitted model and the held-out rows with predictions.

    The labelled rows are checkpointed once to the shared checkpoint folder,
    so the optimizer's passes read them instead of re-parsing the log.
    """
    data = labelled_messages(logs, runs).checkpoint()
    model = classifier_pipeline().fit(data.where(~F.col("held_out")))
    return model, model.transform(data.where(F.col("held_out")))


def injected_line_classifier(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Held-out quality of the classifier: one row of counts, accuracy, majority baseline and AUC."""
    _, scored = train_injected_line_classifier(logs, runs)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(count_rows().alias("held_out_lines"),
                       count_if(F.col("label") == 1.0).alias("positives"),
                       count_if(F.col("prediction") == F.col("label")).alias("correct"))
    return stats.select(
        "held_out_lines", "positives",
        (F.col("correct") / F.col("held_out_lines")).alias("accuracy"),
        (F.greatest(F.col("positives"), F.col("held_out_lines") - F.col("positives"))
         / F.col("held_out_lines")).alias("baseline_accuracy"),
        F.lit(float(auc)).alias("auc"))
