"""Job-history reports over landed event-log lines, one function per view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinlake.errors import PinlakeError
from pinlake.operators import costs, diagnosis
from pinlake.operators import history as h
from pinlake.sources.eventlog import EventLog, of_application
from pinlake.sources.tables import load


def event_log(spark: SparkSession, data_dir: str, app_id: str | None = None) -> EventLog:
    """The landed event log, of one application if ``app_id`` is given."""
    return EventLog.from_lines(load(spark, data_dir, "event_log_lines"), app_id)


def history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.events_per_type(event_log(spark, data_dir))


def history_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.applications(event_log(spark, data_dir))


def history_app_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.app_attempts(event_log(spark, data_dir))


def history_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.jobs(event_log(spark, data_dir))


def history_job_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.job_stages(event_log(spark, data_dir))


def history_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.stages(event_log(spark, data_dir))


def history_stage_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.stage_attempts(event_log(spark, data_dir))


def history_task_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.task_quantiles(event_log(spark, data_dir))


def history_task_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.task_page(event_log(spark, data_dir), offset=0, length=20, sort_by="-runtime")


def history_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.executors(event_log(spark, data_dir))


def history_cached_rdds(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.cached_rdds(event_log(spark, data_dir))


def history_rdd_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.rdd_distribution(event_log(spark, data_dir))


def history_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.environment(event_log(spark, data_dir))


def history_sql_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.sql_executions(event_log(spark, data_dir))


def history_sql_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.sql_metrics(event_log(spark, data_dir))


def history_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.processes(event_log(spark, data_dir))


def history_stage_skew(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    return h.stage_skew(event_log(spark, data_dir), threshold)


def history_executor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.executor_health(event_log(spark, data_dir))


def history_app_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.app_summary(event_log(spark, data_dir))


def history_failed_task_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.failed_task_reasons(event_log(spark, data_dir))


def history_spill_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.spill_stages(event_log(spark, data_dir))


def history_concurrency_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.concurrency_peak(event_log(spark, data_dir))


def history_unredacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.unredacted_secrets(event_log(spark, data_dir))


def history_task_duration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.task_duration_approx(event_log(spark, data_dir))


def stage_runtime_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.stage_runtime_anomaly(event_log(spark, data_dir))


def event_log_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.bad_lines(event_log(spark, data_dir))


def event_log_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decode, type and quarantine all landed lines into ``root``; the event rows written."""
    from pinlake.operators import ingest
    from pinlake.session import work_dir
    root = root or work_dir(spark, "eventlog")
    return ingest.ingest(load(spark, data_dir, "event_log_lines"), root)


def event_log_incremental_ingest(spark: SparkSession, data_dir: str,
                                 root: str | None = None) -> DataFrame:
    """Stream the landed lines into typed tables with a checkpoint; the event rows stored."""
    from pinlake.session import work_dir
    from pinlake.sources.tables import table_path
    from pinlake.streaming import eventlog_stream
    root = root or work_dir(spark, "eventlog-stream")
    return eventlog_stream.incremental_ingest(
        spark, table_path(data_dir, "event_log_lines"), f"{root}/store", f"{root}/checkpoint")


def history_task_stream_windows(spark: SparkSession, data_dir: str,
                                root: str | None = None) -> DataFrame:
    """Hourly task throughput per application, computed by a checkpointed stream."""
    from pinlake.session import work_dir
    from pinlake.sources.tables import table_path
    from pinlake.streaming import eventlog_stream
    root = root or work_dir(spark, "task-windows")
    return eventlog_stream.task_windows(
        spark, table_path(data_dir, "event_log_lines"), f"{root}/task-ends", f"{root}/checkpoint")


def executor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.executor_utilization(event_log(spark, data_dir))


def ingested_event_log(spark: SparkSession, root: str, app_id: str | None = None) -> EventLog:
    """The typed views over tables an earlier ``event_log_ingest`` wrote to ``root``.

    Every operator of ``pinlake.operators.history`` accepts this log as well; it
    reads the tables of the families it needs and parses nothing again.
    """
    return EventLog.from_ingested(spark, root, app_id)


SHARED_SERVER = "app-20260901000000-0000"


def application_timeline(spark: SparkSession, data_dir: str, app_id: str = SHARED_SERVER) -> DataFrame:
    """The course of one application; one without a landed log raises."""
    lines = load(spark, data_dir, "event_log_lines")
    if of_application(lines, app_id).isEmpty():
        raise PinlakeError("not_found", f"no event log of application {app_id!r}")
    return diagnosis.application_timeline(EventLog.from_lines(lines, app_id))


def job_failure_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.job_failure_diagnosis(event_log(spark, data_dir))


def executor_utilization_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.executor_utilization_hourly(event_log(spark, data_dir))


def environment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.environment_changes(event_log(spark, data_dir))


def history_sql_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.sql_plans(event_log(spark, data_dir))


def job_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.job_time_breakdown(event_log(spark, data_dir))


def sql_execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.sql_execution_costs(event_log(spark, data_dir))
