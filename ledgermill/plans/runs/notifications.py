"""Notification fields for finished and overdue runs. The caller is responsible for delivery."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgermill.functions.run_settings import settings_entries
from ledgermill.functions.text import (
    fill_template,
    form_encode,
    to_string_or_placeholder,
)
from ledgermill.functions.times import format_local_time, seconds_between
from ledgermill.plans.selections import has_failed, is_terminal_state
from ledgermill.sources.tables import FolderTables


@dataclass(frozen=True)
class MessageTemplate:
    """Templates for one run outcome. Placeholders may reference other report columns."""

    subject: str
    message: str
    time_zone: str = "UTC"


@dataclass(frozen=True)
class NotificationSettings:
    """Notification options. `constants` adds columns such as priority, analyst or instructions."""

    base_url: str = "http://localhost:8080"
    view: str = "grid"
    success: MessageTemplate = MessageTemplate(
        "{dag_id} Monitoring - Succeeded ",
        "{dag_id} successfully ran",
        "Asia/Hong_Kong",
    )
    failure: MessageTemplate = MessageTemplate(
        "{dag_id} Monitoring - Failed ", "{dag_id} failed"
    )
    # If non-empty, overrides the region and banner from every run's `conf`.
    country_banner: str | None = None
    constants: Mapping[str, str | None] = field(default_factory=dict)

    def run_url(self) -> Column:
        """Build the URL of each run in the scheduler's web UI."""
        query = lit(f"/{self.view.lower()}?dag_run_id=")
        return concat(
            lit(f"{self.base_url}/dags/"), "dag_id", query, form_encode("run_id")
        )


def notices(runs: DataFrame, settings: NotificationSettings | None = None) -> DataFrame:
    """Build the URL, trigger time and type, subject and message for runs in a terminal state."""
    settings = settings or NotificationSettings()
    success = settings.success
    failure = settings.failure

    def choose_by_state(on_success: Column, on_failure: Column) -> Column:
        return when(has_failed(), on_failure).otherwise(on_success)

    conf_entries = settings_entries(
        col("conf"), ["root_dag_id", "country_region", "banner"]
    )
    root_dag_id, region, banner = (
        to_string_or_placeholder(col("entries")[i]) for i in range(3)
    )
    run_banner = concat_ws("/", region, banner)
    is_manual = col("run_id").startswith("manual__")
    fields = {
        **{name: col(name) for name in ("id", "dag_id", "run_id")},
        "root_dag_id": root_dag_id,
        "country_banner": (
            lit(settings.country_banner) if settings.country_banner else run_banner
        ),
        "run_url": settings.run_url(),
        "trigger_time": choose_by_state(
            format_local_time("execution_date", success.time_zone),
            format_local_time("execution_date", failure.time_zone),
        ),
        "trigger_type": when(is_manual, "manual").otherwise("scheduled"),
    }
    constants = {
        name: lit(value).cast("string") for name, value in settings.constants.items()
    }

    def render_template(on_success: str, on_failure: str) -> Column:
        params = fields | constants
        return choose_by_state(
            fill_template(on_success, params), fill_template(on_failure, params)
        )

    rendered = {
        "subject": render_template(success.subject, failure.subject),
        "message": render_template(success.message, failure.message),
    }
    return (
        runs.filter(is_terminal_state())
        .withColumn("entries", conf_entries)
        .select(
            *[
                value.alias(name)
                for name, value in (fields | rendered | constants).items()
            ]
        )
    )


def find_overdue_runs(
    runs: DataFrame,
    sla: timedelta = timedelta(hours=1),
    now: datetime | None = None,
    settings: NotificationSettings | None = None,
) -> DataFrame:
    """Find scheduled runs that did not succeed within `sla` of the end of their data interval.

    `late_seconds` is null for a run that has not succeeded. Such a run is included only if its
    deadline is before `now`, which defaults to the latest `updated_at` in the table.
    """
    as_of = lit(now) if now else runs.agg(F.max("updated_at")).scalar()
    sla_micros = sla // timedelta(microseconds=1)
    due_at = timestamp_micros(unix_micros("data_interval_end") + sla_micros)
    succeeded_at = when(col("state") == "success", col("end_date"))
    is_overdue = (col("run_type") == "scheduled") & (
        coalesce(succeeded_at, as_of) > due_at
    )
    return runs.filter(is_overdue).select(
        "id",
        "dag_id",
        "state",
        due_at.alias("due_at"),
        seconds_between(due_at, succeeded_at).alias("late_seconds"),
        (settings or NotificationSettings()).run_url().alias("run_url"),
    )


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification fields for every finished run."""
    return notices(FolderTables(spark, data_dir).runs)


def missed_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled runs that had not succeeded an hour after their data interval ended."""
    return find_overdue_runs(FolderTables(spark, data_dir).runs)
