"""Running stored parameter sets through their tasks.

``task_params`` is a small settings table (one row per parameter set). Its
valid sets are read to the driver to build a single plan: every line is
scanned once and tested against all sets, emitting one row per set it
contributes to, and a partial aggregate per (set, key) follows. The lines are
never scanned once per set. Each set's result is written under its own folder
(``param_id=<id>``), and rejected sets go to their own table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.aggregates import bucket_start, count_rows
from logtally.operators.filters import interval_condition, pattern_condition
from logtally.plans.quality import task_params_validation

RESULT_SCHEMA = "param_id long, task string, result_key string, result_value long"


def _contribution(row) -> tuple[Column, Column, bool]:
    """Condition, result key and whether the value is a maximum, for one valid parameter set."""
    task = row["task"]
    if task == "task3":
        return F.lit(True), F.col("level"), False
    if task == "task4":
        return pattern_condition(row["pattern"]), F.col("level"), True
    cond = interval_condition(row["start_time"], row["end_time"]) & pattern_condition(row["pattern"])
    if task == "task1":
        return cond, F.col("level"), False
    return cond & (F.col("level") == F.lit(row["level"])), bucket_start(int(row["bucket_seconds"])), False


def _results_for(logs: DataFrame, sets: list) -> DataFrame:
    hits = F.array(*[
        F.when(cond, F.struct(F.lit(int(s["param_id"])).alias("param_id"), F.lit(s["task"]).alias("task"),
                              key.cast("string").alias("result_key"), F.lit(is_max).alias("is_max")))
        for s in sets for cond, key, is_max in [_contribution(s)]])
    found = logs.select(F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"), "message_length")
    agg = found.groupBy("h.param_id", "h.task", "h.result_key", "h.is_max").agg(
        count_rows().alias("n"), F.max("message_length").cast("long").alias("longest"))
    return agg.select("param_id", "task", "result_key",
                      F.when(F.col("is_max"), F.col("longest")).otherwise(F.col("n")).alias("result_value"))


def valid_parameter_sets(params: DataFrame) -> list:
    """The valid rows of the (small) parameter table, read to the driver to build the plan."""
    checked = task_params_validation(params).where(F.col("valid")).select("param_id")
    return params.join(checked, "param_id", "left_semi").orderBy("param_id").collect()


def run_task_parameters(logs: DataFrame, params: DataFrame) -> DataFrame:
    """Results of every valid parameter set: ``(param_id, task, result_key, result_value)``."""
    sets = valid_parameter_sets(params)
    if not sets:
        return logs.sparkSession.createDataFrame(
            [], RESULT_SCHEMA)
    return _results_for(logs, sets)


def rejected_parameter_sets(params: DataFrame) -> DataFrame:
    """The parameter sets that are not run, as stored, each with the first reason that applies."""
    checked = task_params_validation(params).where(~F.col("valid")).select("param_id", "reason")
    return params.join(checked, "param_id").select("param_id", "task", "reason", "start_time", "end_time", "pattern",
                                                   "level", "bucket_seconds")


def write_task_parameter_runs(logs: DataFrame, params: DataFrame, results_folder: str,
                              rejected_folder: str) -> None:
    """Write each valid set's rows under ``param_id=<id>`` and the rejected sets with their reason."""
    (task_params_validation(params).where(~F.col("valid")).select("param_id", "task", "reason")
     .write.mode("errorifexists").parquet(rejected_folder))
    (run_task_parameters(logs, params).repartition("param_id")
     .write.mode("errorifexists").partitionBy("param_id").parquet(results_folder))


def read_task_parameter_runs(spark, results_folder: str) -> DataFrame:
    """Results written by :func:`write_task_parameter_runs`."""
    return spark.read.schema(RESULT_SCHEMA).parquet(results_folder).select(
        "param_id", "task", "result_key", "result_value").orderBy("param_id", "result_key")
