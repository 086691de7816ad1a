"""Predict whether a run will fail and how long it will take, using point-in-time features."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from ledgermill.files import SharedPath
from ledgermill.functions.times import seconds_between
from ledgermill.models.fitting import (
    feature_array,
    fit_classifier,
    fit_regression,
    linear_prediction,
    probability,
    compute_ranking_metrics,
    report_metrics,
)
from ledgermill.operators.running import Rows, nearest, running, total
from ledgermill.plans.selections import finished_runs, has_failed
from ledgermill.scratch import create_scratch_folder, snapshot
from ledgermill.sources.tables import FolderTables

TRAINING_END = datetime(2023, 12, 10, tzinfo=UTC)


def with_job_history(runs: DataFrame, as_of_col: str, outcome: Column) -> DataFrame:
    """Add to each run the outcomes of the same job's runs that ended before its `as_of_col` time.

    The outcomes are aggregated into `past_runs`, `past_total` and `last_outcome`.
    """
    # Clamp the end time to the as-of time, so a run with out-of-order timestamps cannot leak its
    # own outcome into its history.
    end_time = greatest("end_date", as_of_col)
    events = array(
        struct(col(as_of_col).alias("at"), lit(False).alias("is_end")),
        struct(end_time.alias("at"), lit(True).alias("is_end")),
    )
    known_outcome = when(col("is_end"), outcome.cast("double"))
    cumulative = running(
        runs.select("*", inline(events)),
        ["dag_id"],
        ["at", "is_end", "id"],
        past_runs=total(col("is_end").cast("int")),
        past_total=total(known_outcome),
        last_outcome=nearest(known_outcome, Rows.SO_FAR),
    )
    return (
        cumulative.filter(~col("is_end")).drop("at", "is_end").fillna(0, ["past_total"])
    )


def _run_type_indicators() -> list[Column]:
    return [
        col("run_type") == kind for kind in ("manual", "backfill", "dataset_triggered")
    ]


def predict_failures(
    runs: DataFrame, training_end: datetime, model_dir: SharedPath
) -> DataFrame:
    """Predict the failure `risk` of each run queued at or after `training_end`.

    The model is trained on earlier runs and saved to a new `model_dir`.
    """
    eligible_runs = finished_runs(runs).filter(col("queued_at").isNotNull())
    input_cols = [
        "id",
        "dag_id",
        "run_type",
        "external_trigger",
        "queued_at",
        "end_date",
    ]
    eligible_runs = eligible_runs.select(*input_cols, has_failed().alias("failed"))
    past_runs = col("past_runs")
    past_failures = col("past_total")
    features = feature_array(
        # The job's log-odds of failure, smoothed towards prior odds of 1:9 when it has few runs.
        log((past_failures + 0.5) / (past_runs - past_failures + 4.5)),
        col("last_outcome"),
        past_runs == 0,
        col("external_trigger"),
        *_run_type_indicators(),
    )
    runs_with_history = with_job_history(eligible_runs, "queued_at", col("failed"))
    features_df = snapshot(runs_with_history.select("*", features)).rows

    train_df = features_df.filter(greatest("queued_at", "end_date") < lit(training_end))
    model = fit_classifier(train_df, col("failed"))
    model.save(str(model_dir / "model"))
    test_df = features_df.filter(col("queued_at") >= lit(training_end))
    test_df = test_df.withColumn("risk", probability(model))
    report_metrics(model_dir, compute_ranking_metrics(test_df, "risk", "failed"))
    return test_df.select("id", "dag_id", "failed", "risk")


def predict_durations(
    runs: DataFrame, training_end: datetime, model_dir: SharedPath
) -> DataFrame:
    """Predict the duration of each successful run started at or after `training_end`.

    Durations span orders of magnitude, so the model is fitted on log durations and errors are
    measured as abs(log(predicted / actual)). The model is saved to a new `model_dir`.
    """
    succeeded = (col("state") == "success") & (col("end_date") > col("start_date"))
    seconds = seconds_between("start_date", "end_date").alias("actual_seconds")
    eligible_runs = runs.filter(succeeded).select(
        "id", "dag_id", "run_type", "start_date", "end_date", seconds
    )
    log_seconds = log("actual_seconds")
    past_runs = col("past_runs")
    features = feature_array(
        try_divide("past_total", past_runs), past_runs == 0, *_run_type_indicators()
    )
    is_train = col("end_date") < lit(training_end)
    dataset = snapshot(
        with_job_history(eligible_runs, "start_date", log_seconds).select(
            "*", features
        ),
        usual=percentile_approx(when(is_train, log_seconds), 0.5),
    )

    model = fit_regression(dataset.rows.filter(is_train), log_seconds)
    model.save(str(model_dir / "model"))
    test_df = dataset.rows.filter(col("start_date") >= lit(training_end))
    test_df = test_df.withColumn("prediction", linear_prediction(model))

    def median_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(prediction - log_seconds), 0.5)

    metrics = test_df.agg(
        count("*").alias("runs"),
        median_error(col("prediction")).alias("median_error"),
        median_error(lit(dataset.totals["usual"])).alias("median_error_of_a_constant"),
    )
    report_metrics(model_dir, metrics.first().asDict())
    predicted_seconds = exp("prediction").alias("predicted_seconds")
    return test_df.select("id", "dag_id", "actual_seconds", predicted_seconds)


def predict_run_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out run's failure probability from data available when it was queued."""
    runs = FolderTables(spark, data_dir).runs
    return predict_failures(runs, TRAINING_END, create_scratch_folder(spark, "model"))


def predict_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out run's duration from data available when it started."""
    runs = FolderTables(spark, data_dir).runs
    return predict_durations(runs, TRAINING_END, create_scratch_folder(spark, "model"))
