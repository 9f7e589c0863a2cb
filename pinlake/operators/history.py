"""Job history computed from event logs: the monitoring service's views as Spark jobs.

Every function takes an :class:`~pinlake.sources.eventlog.EventLog` and
returns one DataFrame covering all applications and attempts at once. Keys
are ``app_id, attempt_id`` (attempt null when the log names none); joins on
the attempt use a non-null key column so null attempts match.

Aggregations run with partial (map-side) aggregation; windows are
partitioned by stage attempt or finer, never by application alone, so the
hot long-running application is spread over many tasks.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinlake.functions.columns import REDACTED, SECRET_PATTERN, rank_rule_index
from pinlake.sources.eventlog import EventLog

ATT = "_att"
POS = ("file_index", "line_no")
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def keyed(df: DataFrame) -> DataFrame:
    """Add the join key ``_att``: the attempt id, or '' for logs without one."""
    return df.withColumn(ATT, F.coalesce(F.col("attempt_id"), F.lit("")))


def side(df: DataFrame) -> DataFrame:
    """A keyed frame for the right side of a join: attempt_id dropped to avoid ambiguity."""
    return keyed(df).drop("attempt_id")


def pos() -> Column:
    return F.struct(*[F.col(c) for c in POS])


def last_by_pos(c) -> Column:
    return F.max_by(c, pos())


def last_of(event: str, c: Column) -> Column:
    """The value of the last event of that name; null if there is none."""
    return F.max_by(c, F.when(F.col("event") == event, pos()))


def z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def ms_between(start: Column, end: Column) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)


# -- events and applications ------------------------------------------------------


def events_per_type(log: EventLog) -> DataFrame:
    return log.events().groupBy("app_id", "attempt_id", "event").agg(F.count("*").alias("n"))


def _attempts(log: EventLog) -> DataFrame:
    start, end, version = (f"SparkListener{e}" for e in ("ApplicationStart", "ApplicationEnd", "LogStart"))
    return log.applications().groupBy("app_id", "attempt_id").agg(
        F.min(F.when(F.col("event") == start, F.col("ts"))).alias("start_time"),
        last_of(start, F.struct(F.col("app_name").alias("name"), "spark_user")).alias("s"),
        last_of(end, F.struct(F.col("ts").alias("end_time"), "exit_code")).alias("e"),
        last_of(version, F.col("spark_version")).alias("spark_version")).where(F.col("s").isNotNull()).select(
        "app_id", "attempt_id", "start_time", "s.*", "e.*", "spark_version")


def applications(log: EventLog) -> DataFrame:
    """One row per application with an ApplicationStart; status completed or running."""
    t = _attempts(log)
    latest = F.max_by(F.struct("name", "spark_user", "spark_version", "end_time"),
                      F.struct("start_time", "attempt_id"))
    g = t.groupBy("app_id").agg(latest.alias("l"), F.min("start_time").alias("start_time"),
                                F.count("*").cast("int").alias("attempts"))
    return g.select(
        "app_id", F.col("l.name").alias("name"), F.col("l.spark_user").alias("spark_user"),
        F.col("l.spark_version").alias("spark_version"), "start_time",
        F.col("l.end_time").alias("end_time"),
        ms_between(F.col("start_time"), F.col("l.end_time")).alias("duration_ms"),
        F.when(F.col("l.end_time").isNotNull(), "completed").otherwise("running").alias("status"),
        "attempts")


def filter_applications(apps: DataFrame, status: str | None = None, min_date=None,
                        max_date=None, min_end_date=None, max_end_date=None,
                        limit: int | None = None) -> DataFrame:
    """The list filters of the monitoring service: status, start and end ranges, newest first."""
    if status:
        apps = apps.where(F.col("status") == status)
    if min_date is not None:
        apps = apps.where(F.col("start_time") >= F.lit(min_date))
    if max_date is not None:
        apps = apps.where(F.col("start_time") <= F.lit(max_date))
    if min_end_date is not None:
        apps = apps.where(F.col("end_time") >= F.lit(min_end_date))
    if max_end_date is not None:
        apps = apps.where(F.col("end_time") <= F.lit(max_end_date))
    if limit is not None:
        apps = apps.orderBy(F.col("start_time").desc(), "app_id").limit(limit)
    return apps


def app_attempts(log: EventLog) -> DataFrame:
    t = _attempts(log)
    entry = F.struct(
        "attempt_id", "start_time", "end_time",
        ms_between(F.col("start_time"), F.col("end_time")).alias("duration_ms"),
        "spark_user", F.col("end_time").isNotNull().alias("completed"),
        F.col("exit_code").cast("int").alias("exit_code"))
    return t.groupBy("app_id").agg(F.sort_array(F.collect_list(entry)).alias("attempts"))


# -- jobs and stages ------------------------------------------------------------------


def started_jobs(log: EventLog, with_start: bool = True) -> DataFrame:
    """Every started job with what its start and its end say; ``ended`` tells if there is an end.

    Without ``with_start``, jobs whose start is missing from the log count too.
    """
    start = F.struct("submission_time", "stage_ids", "stage_infos", "properties")
    end = F.struct("completion_time", "result", "message", F.lit(True).alias("ended"))
    return log.jobs_raw().groupBy("app_id", "attempt_id", "job_id").agg(
        last_of("SparkListenerJobStart", start).alias("s"),
        last_of("SparkListenerJobEnd", end).alias("e")).where(F.col("s").isNotNull() | ~F.lit(with_start)).select(
        "app_id", "attempt_id", "job_id", "s.*", "e.completion_time", "e.result", "e.message",
        F.coalesce("e.ended", F.lit(False)).alias("ended"))


def jobs(log: EventLog) -> DataFrame:
    log = log.only("job", "application")
    ends = side(log.attempt_ends().withColumnRenamed("ended", "attempt_ended"))
    j = keyed(started_jobs(log)).join(ends, ["app_id", ATT], "left")
    last_info = F.element_at(F.col("stage_infos"), -1)
    name = F.coalesce(F.col("properties").getItem("spark.job.description"),
                      last_info.getField("Stage Name"))
    status = (F.when(F.col("result") == "JobSucceeded", "succeeded")
              .when(F.col("result") == "JobFailed", "failed")
              .when(F.coalesce(F.col("attempt_ended"), F.lit(False)), "unknown")
              .otherwise("running"))
    tasks = F.aggregate(F.coalesce(F.col("stage_infos"), F.array()), F.lit(0),
                        lambda acc, x: acc + F.coalesce(x.getField("Number of Tasks"), F.lit(0)))
    return j.select(
        "app_id", "attempt_id", F.col("job_id").cast("int"), name.alias("name"),
        "submission_time", "completion_time", status.alias("status"),
        F.size(F.coalesce(F.col("stage_ids"), F.array())).cast("int").alias("num_stages"),
        tasks.cast("int").alias("num_tasks"),
        F.col("properties").getItem("spark.sql.execution.id").try_cast("bigint")
        .alias("sql_execution_id"))


def _stage_outcomes(log: EventLog) -> DataFrame:
    """Per stage id: whether any attempt was submitted, completed cleanly, or failed."""
    s = log.stages_raw()
    completed = F.col("event") == "SparkListenerStageCompleted"
    return s.groupBy("app_id", "attempt_id", "stage_id").agg(
        F.lit(True).alias("submitted"),
        F.max((completed & F.col("failure_reason").isNull()).cast("int")).alias("ok"),
        F.max((completed & F.col("failure_reason").isNotNull()).cast("int")).alias("bad"))


def _task_counts(tasks: DataFrame, keys: list[str]) -> DataFrame:
    return tasks.groupBy(*keys).agg(
        F.count_if("is_success").alias("succeeded_tasks"),
        F.count_if("is_failed").alias("failed_tasks"),
        F.count_if("is_killed").alias("killed_tasks"))


def job_stages(log: EventLog) -> DataFrame:
    log = log.only("job", "stage", "task")
    s = keyed(started_jobs(log))
    declared = s.select(
        "app_id", "attempt_id", ATT, "job_id", F.col("ended").alias("job_ended"),
        F.explode_outer(F.array_distinct("stage_ids")).alias("stage_id"))
    out = side(_stage_outcomes(log))
    counts = side(_task_counts(log.tasks(), ["app_id", "attempt_id", "stage_id"]))
    d = declared.join(out, ["app_id", ATT, "stage_id"], "left").join(
        counts, ["app_id", ATT, "stage_id"], "left")
    per_job = d.groupBy("app_id", "attempt_id", "job_id").agg(
        F.count_if(F.col("ok") == 1).cast("int").alias("completed_stages"),
        F.count_if((F.col("bad") == 1) & ~F.coalesce(F.col("ok") == 1, F.lit(False)))
        .cast("int").alias("failed_stages"),
        F.count_if(F.col("submitted").isNull() & F.col("stage_id").isNotNull() & F.col("job_ended"))
        .cast("int").alias("skipped_stages"),
        F.coalesce(F.sum("succeeded_tasks"), F.lit(0)).cast("long").alias("succeeded_tasks"),
        F.coalesce(F.sum("failed_tasks"), F.lit(0)).cast("long").alias("failed_tasks"),
        F.coalesce(F.sum("killed_tasks"), F.lit(0)).cast("long").alias("killed_tasks"))
    ids = s.select("app_id", ATT, "job_id",
                   F.array_sort(F.coalesce("stage_ids", F.array().cast("array<int>")))
                   .alias("stage_ids"))
    return keyed(per_job).join(ids, ["app_id", ATT, "job_id"]).select(
        "app_id", "attempt_id", F.col("job_id").cast("int"), "stage_ids", "completed_stages",
        "failed_stages", "skipped_stages", "succeeded_tasks", "failed_tasks", "killed_tasks")


TASK_SUMS = ("run_time", "cpu_time", "gc_time", "result_size", "input_bytes", "input_records",
             "shuffle_read_bytes", "shuffle_read_records", "shuffle_write_bytes",
             "shuffle_write_records", "memory_spilled", "disk_spilled")

STAGE_KEYS = ["app_id", "attempt_id", "stage_id", "stage_attempt_id"]


def stage_attempts(log: EventLog) -> DataFrame:
    """Ended tasks per stage attempt: counts by outcome and metric sums."""
    t = log.tasks()
    names = {"run_time": "executor_run_time_ms", "cpu_time": "executor_cpu_time_ns",
             "gc_time": "jvm_gc_time_ms"}
    g = t.groupBy(*STAGE_KEYS).agg(
        F.count("*").alias("tasks"), F.count_if("is_success").alias("succeeded"),
        F.count_if("is_failed").alias("failed"), F.count_if("is_killed").alias("killed"),
        *[F.sum(c).cast("long").alias(names.get(c, c)) for c in TASK_SUMS],
        F.max("peak_memory").cast("long").alias("peak_execution_memory"))
    return g


def stages(log: EventLog) -> DataFrame:
    log = log.only("job", "stage", "task")
    raw = log.stages_raw()
    submitted = F.col("event") == "SparkListenerStageSubmitted"
    completed = F.col("event") == "SparkListenerStageCompleted"
    att = raw.groupBy(*STAGE_KEYS).agg(
        last_by_pos(F.col("name")).alias("name"),
        last_by_pos(F.col("num_tasks")).alias("num_tasks"),
        F.min("submission_time").alias("submission_time"),
        F.max(F.when(completed, F.col("completion_time"))).alias("completion_time"),
        F.max(completed.cast("int")).alias("is_completed"),
        F.max(F.when(completed, F.col("failure_reason"))).alias("failure_reason"),
        F.max(submitted.cast("int")).alias("is_submitted"))
    status = (F.when(F.col("failure_reason").isNotNull(), "failed")
              .when(F.col("is_completed") == 1, "complete").otherwise("active"))
    seen = att.select(*STAGE_KEYS, "name", "num_tasks", "submission_time", "completion_time",
                      status.alias("status"))
    # Declared stages that never ran: pending while a declaring job is open, else skipped.
    declared = keyed(started_jobs(log)).select(
        "app_id", "attempt_id", ATT, F.col("ended").alias("job_ended"),
        F.explode("stage_infos").alias("i"))
    declared = declared.select(
        "app_id", "attempt_id", ATT, "job_ended",
        F.col("i.`Stage ID`").alias("stage_id"), F.col("i.`Stage Name`").alias("name"),
        F.col("i.`Number of Tasks`").alias("num_tasks"))
    never = declared.join(side(raw.select("app_id", "attempt_id", "stage_id").distinct()),
                          ["app_id", ATT, "stage_id"], "left_anti")
    never = never.groupBy("app_id", "attempt_id", "stage_id").agg(
        F.min("name").alias("name"), F.max("num_tasks").alias("num_tasks"),
        F.min(F.col("job_ended").cast("int")).alias("all_ended"))
    pending = never.select(
        "app_id", "attempt_id", "stage_id", F.lit(0).alias("stage_attempt_id"), "name",
        "num_tasks", F.lit(None).cast("timestamp").alias("submission_time"),
        F.lit(None).cast("timestamp").alias("completion_time"),
        F.when(F.col("all_ended") == 1, "skipped").otherwise("pending").alias("status"))
    allst = seen.unionByName(pending)
    t = log.tasks().groupBy(*STAGE_KEYS).agg(
        F.count_if("is_success").alias("complete_tasks"),
        F.count_if("is_failed").alias("failed_tasks"),
        F.sum("run_time").alias("executor_run_time_ms"), F.sum("input_bytes").alias("input_bytes"),
        F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
        F.sum("memory_spilled").alias("memory_spilled"),
        F.sum("disk_spilled").alias("disk_spilled"))
    j = keyed(allst).join(side(t), ["app_id", ATT, "stage_id", "stage_attempt_id"], "left")
    zero = ["complete_tasks", "failed_tasks", "executor_run_time_ms", "input_bytes",
            "shuffle_read_bytes", "shuffle_write_bytes", "memory_spilled", "disk_spilled"]
    return j.select(
        "app_id", "attempt_id", F.col("stage_id").cast("int"),
        F.col("stage_attempt_id").cast("int"), "name", "status",
        F.col("num_tasks").cast("int"), "submission_time", "completion_time",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero])


# -- tasks ---------------------------------------------------------------------------

def quantile_metrics() -> dict[str, Column]:
    """Task metrics summarised by quantile, by output name."""
    return {
        "duration_ms": F.col("finish_ms") - F.col("launch_ms"),
        "executor_run_time_ms": F.col("run_time"),
        "executor_cpu_time_ns": F.col("cpu_time"),
        "jvm_gc_time_ms": F.col("gc_time"),
        "input_bytes": F.col("input_bytes"),
        "shuffle_read_bytes": F.col("shuffle_read_bytes"),
        "shuffle_write_bytes": F.col("shuffle_write_bytes"),
        "memory_spilled": F.col("memory_spilled"),
    }


def task_quantiles(log: EventLog, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Rank-rule quantiles of task metrics over each stage attempt's successful tasks.

    The value at 0-based index ``min(floor(q*n), n-1)`` of the sorted values.
    Metrics are unpivoted, ranked per (stage attempt, metric) and only the
    ranks a quantile asks for are kept.
    """
    t = log.tasks().where(F.col("is_success"))
    long = t.select(*STAGE_KEYS, F.inline(F.array(*[
        F.struct(F.lit(k).alias("metric"), v.cast("long").alias("value"))
        for k, v in quantile_metrics().items()])))
    part = Window.partitionBy(*STAGE_KEYS, "metric")
    ranked = long.withColumn("rn", F.row_number().over(part.orderBy("value")) - 1) \
        .withColumn("n", F.count("*").over(part))
    wanted = F.array(*[F.struct(F.lit(q).alias("quantile"),
                                rank_rule_index(F.col("n"), q).alias("idx")) for q in quantiles])
    hits = ranked.select("*", F.explode(F.filter(wanted, lambda w: w["idx"] == F.col("rn")))
                         .alias("w"))
    return hits.select(*STAGE_KEYS, "metric", F.col("w.quantile").cast("double").alias("quantile"),
                       "value")


def task_page(log: EventLog, offset: int = 0, length: int = 20, sort_by: str = "-runtime",
              status: str | None = None) -> DataFrame:
    """Tasks of every stage attempt in ``sort_by`` order, positions offset+1..offset+length.

    A ``row_number() <= k`` filter plans as a per-group limit, so each task
    keeps only the first rows of each stage attempt before the shuffle.
    """
    t = log.tasks()
    state = (F.when(F.col("is_killed"), "KILLED").when(F.col("failed_flag"), "FAILED")
             .otherwise("SUCCESS"))
    t = t.withColumn("status", state)
    if status:
        t = t.where(F.col("status") == status.upper())
    keys = {"runtime": F.col("run_time_raw"), "id": F.col("task_id"),
            "launch": F.col("launch_ms"), "duration": F.col("finish_ms") - F.col("launch_ms")}
    name = sort_by.lstrip("-")
    key = keys.get(name, F.col("run_time_raw"))
    first = key.desc_nulls_last() if sort_by.startswith("-") else key.asc_nulls_first()
    w = Window.partitionBy(*STAGE_KEYS).orderBy(first, F.col("task_id").asc())
    r = t.withColumn("rank", F.row_number().over(w)).where(
        (F.col("rank") > offset) & (F.col("rank") <= offset + length))
    return r.select(
        *STAGE_KEYS, F.col("rank").cast("int"), "task_id", F.col("index").cast("int"),
        F.col("task_attempt").cast("int"), "executor_id", "host",
        F.timestamp_millis("launch_ms").alias("launch_time"),
        F.timestamp_millis("finish_ms").alias("finish_time"), "status",
        F.col("run_time_raw").alias("executor_run_time_ms"))


def stage_skew(log: EventLog, threshold: float = 5.0) -> DataFrame:
    """Each job's most skewed stage attempt by max / median successful task run time."""
    log = log.only("job", "task")
    t = log.tasks().where(F.col("is_success")).select(*STAGE_KEYS, F.col("run_time").alias("v"))
    part = Window.partitionBy(*STAGE_KEYS)
    r = t.withColumn("rn", F.row_number().over(part.orderBy("v")) - 1) \
        .withColumn("n", F.count("*").over(part))
    per = r.groupBy(*STAGE_KEYS).agg(
        F.first("n").alias("tasks"),
        F.max(F.when(F.col("rn") == rank_rule_index(F.col("n"), 0.5), F.col("v")))
        .alias("median_run_time_ms"),
        F.max("v").alias("max_run_time_ms"))
    per = per.withColumn("ratio", F.when(F.col("median_run_time_ms") != 0,
                                         F.col("max_run_time_ms") / F.col("median_run_time_ms")))
    per = per.where(F.col("ratio") >= threshold)
    js = started_jobs(log).select("app_id", "attempt_id", "job_id",
                                 F.explode(F.array_distinct("stage_ids")).alias("stage_id"))
    j = keyed(js).join(side(per), ["app_id", ATT, "stage_id"])
    best = F.max_by(F.struct("stage_id", "stage_attempt_id", "tasks", "median_run_time_ms",
                             "max_run_time_ms", "ratio"),
                    F.struct(F.col("ratio"), -F.col("stage_id"), -F.col("stage_attempt_id")))
    return j.groupBy("app_id", "attempt_id", "job_id").agg(best.alias("b")).select(
        "app_id", "attempt_id", F.col("job_id").cast("int"),
        F.col("b.stage_id").cast("int").alias("stage_id"),
        F.col("b.stage_attempt_id").cast("int").alias("stage_attempt_id"),
        F.col("b.tasks").cast("long").alias("tasks"),
        F.col("b.median_run_time_ms").cast("long").alias("median_run_time_ms"),
        F.col("b.max_run_time_ms").cast("long").alias("max_run_time_ms"),
        F.col("b.ratio").cast("double").alias("ratio"))


def failed_task_reasons(log: EventLog) -> DataFrame:
    t = log.tasks().where(~F.coalesce(F.col("reason") == "Success", F.lit(False)))
    return t.groupBy("app_id", "attempt_id", "reason", "exception_class").agg(
        F.count("*").alias("tasks"),
        F.count_distinct("stage_id", "stage_attempt_id").alias("stages"))


def spill_stages(log: EventLog) -> DataFrame:
    log = log.only("stage", "task")
    t = log.tasks()
    g = t.groupBy(*STAGE_KEYS).agg(
        F.sum("memory_spilled").cast("long").alias("memory_spilled"),
        F.sum("disk_spilled").cast("long").alias("disk_spilled"),
        F.count("*").alias("tasks"),
        F.count_if((F.col("memory_spilled") > 0) | (F.col("disk_spilled") > 0))
        .alias("spilling_tasks"))
    g = g.where((F.col("memory_spilled") > 0) | (F.col("disk_spilled") > 0))
    names = log.stages_raw().groupBy(*STAGE_KEYS).agg(last_by_pos(F.col("name")).alias("name"))
    return keyed(g).join(side(names), ["app_id", ATT, "stage_id", "stage_attempt_id"], "left").select(
        "app_id", "attempt_id", F.col("stage_id").cast("int"),
        F.col("stage_attempt_id").cast("int"), "name", "memory_spilled", "disk_spilled",
        "tasks", "spilling_tasks")


def task_duration_approx(log: EventLog, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of successful task durations per attempt.

    Sketches merge across tasks, so the long-running hot application is
    aggregated in parallel rather than in one task.
    """
    t = log.tasks().where(F.col("is_success")).select(
        "app_id", "attempt_id", (F.col("finish_ms") - F.col("launch_ms")).alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("app_id", "attempt_id").agg(F.count("*").alias("tasks"), q.alias("q")).select(
        "app_id", "attempt_id", "tasks", F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p90_ms"), F.col("q")[2].cast("long").alias("p99_ms"))


def concurrency_peak(log: EventLog, bucket_ms: int = 3_600_000) -> DataFrame:
    """Peak simultaneously running tasks per attempt and the first instant it occurs.

    Launches add one and finishes subtract one; deltas are summed per
    instant first. The running sum is split by time bucket: bucket totals are
    prefixed per attempt (a small table), then each bucket is scanned in its
    own window partition from that offset, so no attempt is one partition.
    """
    log = log.only("executor", "task")
    t = log.tasks().where(F.col("launch_ms").isNotNull() & F.col("finish_ms").isNotNull())
    deltas = t.select("app_id", "attempt_id", F.inline(F.array(
        F.struct(F.col("launch_ms").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("finish_ms").alias("t"), F.lit(-1).alias("d")))))
    per_t = deltas.groupBy("app_id", "attempt_id", "t").agg(F.sum("d").alias("d")) \
        .withColumn("bucket", F.floor(F.col("t") / bucket_ms))
    bucket_tot = per_t.groupBy("app_id", "attempt_id", "bucket").agg(F.sum("d").alias("bd"))
    before = Window.partitionBy("app_id", "attempt_id").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_tot.withColumn("offset", F.coalesce(F.sum("bd").over(before), F.lit(0)))
    within = Window.partitionBy("app_id", "attempt_id", "bucket").orderBy("t") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = keyed(per_t).join(side(offsets).drop("bd"), ["app_id", ATT, "bucket"]) \
        .withColumn("running", F.col("offset") + F.sum("d").over(within))
    peak = running.groupBy("app_id", "attempt_id").agg(
        F.max(F.struct(F.col("running"), (-F.col("t")).alias("neg_t"))).alias("p"))
    cores = log.executors_raw().where(F.col("event") == "SparkListenerExecutorAdded").groupBy(
        "app_id", "attempt_id").agg(F.sum("total_cores").cast("int").alias("total_cores"))
    return keyed(peak).join(side(cores), ["app_id", ATT], "left").select(
        "app_id", "attempt_id", F.col("p.running").cast("int").alias("peak_tasks"),
        F.timestamp_millis(-F.col("p.neg_t")).alias("peak_time"), "total_cores")


# -- executors, storage, environment ------------------------------------------------------


def _task_totals_by_executor(log: EventLog) -> DataFrame:
    return log.tasks().groupBy("app_id", "attempt_id", "executor_id").agg(
        F.count_if("is_success").alias("completed_tasks"),
        F.count_if("is_failed").alias("failed_tasks"),
        F.count("*").alias("tasks"),
        F.sum(F.col("finish_ms") - F.col("launch_ms")).alias("total_duration_ms"),
        F.sum("gc_time").alias("total_gc_time_ms"), F.sum("input_bytes").alias("input_bytes"),
        F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"))


def executors(log: EventLog) -> DataFrame:
    log = log.only("executor", "task")
    known = log.executors_raw().groupBy("app_id", "attempt_id", "executor_id").agg(
        last_of("SparkListenerExecutorAdded", F.struct("host", "total_cores", "ts")).alias("a"),
        last_of("SparkListenerBlockManagerAdded", F.struct("host", "ts", "max_memory")).alias("b"),
        last_of("SparkListenerExecutorRemoved", F.struct("ts", "remove_reason")).alias("r")).where(
        F.col("a").isNotNull() | F.col("b").isNotNull())
    j = keyed(known).join(side(_task_totals_by_executor(log)), ["app_id", ATT, "executor_id"], "left")
    return j.select(
        "app_id", "attempt_id", "executor_id",
        F.coalesce("a.host", "b.host").alias("host"),
        F.col("a.total_cores").cast("int").alias("total_cores"),
        F.coalesce("a.ts", "b.ts").alias("add_time"),
        F.col("b.max_memory").cast("long").alias("max_memory"),
        F.col("r.ts").alias("remove_time"), F.col("r.remove_reason").alias("remove_reason"),
        F.col("r").isNull().alias("is_active"),
        z("completed_tasks").alias("completed_tasks"), z("failed_tasks").alias("failed_tasks"),
        z("total_duration_ms").alias("total_duration_ms"),
        z("total_gc_time_ms").alias("total_gc_time_ms"), z("input_bytes").alias("input_bytes"),
        z("shuffle_read_bytes").alias("shuffle_read_bytes"),
        z("shuffle_write_bytes").alias("shuffle_write_bytes"))


def _held_blocks(log: EventLog) -> DataFrame:
    """Blocks of RDDs still persisted: last state per (block, executor), RDD not unpersisted."""
    log = log.only("block")
    b = log.blocks_raw()
    upd = b.where((F.col("event") == "SparkListenerBlockUpdated")
                  & F.col("block_id").rlike(r"^rdd_[0-9]+_[0-9]+$"))
    last = upd.groupBy("app_id", "attempt_id", "block_id", "executor_id").agg(
        F.max_by(F.struct("host", "memory_size", "disk_size", *POS), pos()).alias("s"))
    last = last.select(
        "app_id", "attempt_id", "block_id", "executor_id", "s.*",
        F.regexp_extract("block_id", r"^rdd_([0-9]+)_", 1).try_cast("int").alias("rdd_id"),
        F.regexp_extract("block_id", r"_([0-9]+)$", 1).try_cast("int").alias("partition"))
    last_update = last.groupBy("app_id", "attempt_id", "rdd_id").agg(F.max(pos()).alias("lu"))
    unp = b.where(F.col("event") == "SparkListenerUnpersistRDD").groupBy(
        "app_id", "attempt_id", F.col("unpersisted_rdd").alias("rdd_id")).agg(
        F.max(pos()).alias("lp"))
    gone = keyed(last_update).join(side(unp), ["app_id", ATT, "rdd_id"]).where(
        F.col("lp") > F.col("lu")).select("app_id", ATT, "rdd_id")
    held = keyed(last).where((F.col("memory_size") > 0) | (F.col("disk_size") > 0))
    return held.join(gone, ["app_id", ATT, "rdd_id"], "left_anti").drop(ATT)


def cached_rdds(log: EventLog) -> DataFrame:
    h = _held_blocks(log)
    return h.groupBy("app_id", "attempt_id", "rdd_id").agg(
        F.count_distinct("partition").cast("int").alias("cached_partitions"),
        F.sum("memory_size").cast("long").alias("memory_used"),
        F.sum("disk_size").cast("long").alias("disk_used"))


def rdd_distribution(log: EventLog) -> DataFrame:
    h = _held_blocks(log)
    return h.groupBy("app_id", "attempt_id", "rdd_id", "executor_id").agg(
        F.max("host").alias("host"), F.count("*").cast("int").alias("blocks"),
        F.sum("memory_size").cast("long").alias("memory_used"),
        F.sum("disk_size").cast("long").alias("disk_used"))


SECTIONS = (("jvm", "jvm"), ("spark", "spark"), ("hadoop", "hadoop"), ("system", "system"),
            ("metrics", "metrics"), ("classpath", "classpath"))


def _last_environment(log: EventLog) -> DataFrame:
    e = log.environment_raw()
    cols = [c for _, c in SECTIONS]
    last = e.groupBy("app_id", "attempt_id").agg(
        F.max_by(F.struct(*cols), pos()).alias("e"))
    entries = F.array(*[F.struct(F.lit(name).alias("section"), F.col(f"e.{c}").alias("m"))
                        for name, c in SECTIONS])
    return last.select("app_id", "attempt_id", F.inline(entries)).select(
        "app_id", "attempt_id", "section", F.explode("m").alias("key", "value"))


def environment(log: EventLog) -> DataFrame:
    """Each attempt's last environment, one row per (section, key), secrets masked."""
    env = _last_environment(log)
    secret = F.col("key").rlike(SECRET_PATTERN) | F.coalesce(
        F.col("value").rlike(SECRET_PATTERN), F.lit(False))
    return env.select("app_id", "attempt_id", "section", "key",
                      F.when(secret, F.lit(REDACTED)).otherwise(F.col("value")).alias("value"))


def unredacted_secrets(log: EventLog) -> DataFrame:
    """Secret-named Spark, Hadoop or system properties logged in clear text (length only)."""
    env = _last_environment(log).where(F.col("section").isin("spark", "hadoop", "system"))
    hit = (F.col("key").rlike(SECRET_PATTERN) & (F.length("value") > 0)
           & ~F.col("value").contains("redacted"))
    return env.where(hit).select("app_id", "attempt_id", "section", "key",
                                 F.length("value").cast("int").alias("value_length"))


def sql_executions(log: EventLog) -> DataFrame:
    log = log.only("execution", "job")
    known = log.executions_raw().groupBy("app_id", "attempt_id", "execution_id").agg(
        last_of("SparkListenerSQLExecutionStart", F.struct("description", "ts")).alias("s"),
        last_of("SparkListenerSQLExecutionEnd", F.struct("ts", "error_message")).alias("e")).where(
        F.col("s").isNotNull())
    j = started_jobs(log).select("app_id", "attempt_id", "job_id", "result", F.col("properties").getItem(
        "spark.sql.execution.id").try_cast("bigint").alias("execution_id")).where(
        F.col("execution_id").isNotNull())
    jobs_of = j.groupBy("app_id", "attempt_id", "execution_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("result") == "JobSucceeded", F.col("job_id"))))
        .alias("succeeded_jobs"),
        F.array_sort(F.collect_list(F.when(F.col("result") == "JobFailed", F.col("job_id"))))
        .alias("failed_jobs"),
        F.array_sort(F.collect_list(F.when(F.col("result").isNull(), F.col("job_id"))))
        .alias("running_jobs"))
    out = keyed(known).join(side(jobs_of), ["app_id", ATT, "execution_id"], "left")
    status = (F.when(F.col("e").isNull(), "running")
              .when(F.coalesce(F.length("e.error_message"), F.lit(0)) > 0, "failed")
              .otherwise("completed"))
    empty = F.array().cast("array<int>")
    return out.select(
        "app_id", "attempt_id", "execution_id", F.col("s.description").alias("description"),
        F.col("s.ts").alias("submission_time"), F.col("e.ts").alias("completion_time"),
        ms_between(F.col("s.ts"), F.col("e.ts")).alias("duration_ms"), status.alias("status"),
        F.coalesce("succeeded_jobs", empty).alias("succeeded_jobs"),
        F.coalesce("failed_jobs", empty).alias("failed_jobs"),
        F.coalesce("running_jobs", empty).alias("running_jobs"))


PLAN_NODE_METRICS = ("array<struct<node_index:int, node_name:string, metric_name:string, "
                     "accumulator_id:bigint, metric_type:string>>")


def plan_flattener():
    """A vectorised UDF: plan JSON text -> pre-order nodes with their metrics.

    Built inside a function so the helper travels to Python workers by value
    and needs no import of this package there.
    """

    def flatten(plan_json):
        if not plan_json:
            return []
        try:
            root = json.loads(plan_json)
        except ValueError:
            return []
        out, stack, index = [], [root], 0
        while stack:
            node = stack.pop()
            if not isinstance(node, dict):
                continue
            for m in node.get("metrics") or []:
                out.append({"node_index": index, "node_name": node.get("nodeName"),
                            "metric_name": m.get("name"),
                            "accumulator_id": m.get("accumulatorId"),
                            "metric_type": m.get("metricType")})
            index += 1
            stack.extend(reversed(node.get("children") or []))
        return out

    def run(plans: pd.Series) -> pd.Series:
        return plans.map(flatten)

    return F.pandas_udf(run, PLAN_NODE_METRICS)


def sql_metrics(log: EventLog) -> DataFrame:
    """Each execution's final plan, flattened, with metric values from accumulator updates.

    The plan tree is recursive JSON of any depth, so it is flattened by a
    small vectorised Python helper per plan; the accumulator sums are plain
    aggregations over task and driver updates, joined on accumulator id.
    """
    log = log.only("sql", "accumulator")
    q = log.sql_raw()
    plans = q.where(F.col("event").isin("SparkListenerSQLExecutionStart",
                                        "SparkListenerSQLAdaptiveExecutionUpdate"))
    rank = F.struct((F.col("event") == "SparkListenerSQLAdaptiveExecutionUpdate").cast("int"),
                    F.col("file_index"), F.col("line_no"))
    final = plans.groupBy("app_id", "attempt_id", "execution_id").agg(
        F.max_by("plan_json", rank).alias("plan_json"))
    nodes = final.select("app_id", "attempt_id", "execution_id",
                         F.explode(plan_flattener()("plan_json")).alias("n")).select(
        "app_id", "attempt_id", "execution_id", "n.*")
    task_acc = log.accumulator_updates().select(
        "app_id", "attempt_id", "accumulator_id", F.col("update").try_cast("bigint").alias("v"))
    driver_acc = q.where(F.col("event") == "SparkListenerDriverAccumUpdates").select(
        "app_id", "attempt_id", F.explode("accum_updates").alias("u")).select(
        "app_id", "attempt_id", F.col("u")[0].alias("accumulator_id"), F.col("u")[1].alias("v"))
    acc = task_acc.unionByName(driver_acc).where(F.col("v").isNotNull()).groupBy(
        "app_id", "attempt_id", "accumulator_id").agg(F.sum("v").alias("value"))
    k = ["app_id", ATT, "accumulator_id"]
    return keyed(nodes).join(side(acc), k, "left").select(
        "app_id", "attempt_id", "execution_id", "node_index", "node_name", "metric_name",
        "accumulator_id", "metric_type", F.col("value").cast("long").alias("value"))


def processes(log: EventLog) -> DataFrame:
    x = log.executors_raw().where(F.col("event") == "SparkListenerMiscellaneousProcessAdded")
    return x.select("app_id", "attempt_id", "process_id", "host_port",
                    F.col("cores").cast("int").alias("cores"), F.col("ts").alias("add_time"))


def executor_health(log: EventLog) -> DataFrame:
    """Executors (not the driver) that were removed or whose last exclusion event excludes them."""
    log = log.only("executor", "task")
    excluded = "SparkListenerExecutorExcluded"
    exclusion = F.when(F.col("event").isin(excluded, "SparkListenerExecutorUnexcluded"), pos())
    known = log.executors_raw().where(F.col("executor_id") != "driver").groupBy(
        "app_id", "attempt_id", "executor_id").agg(
        last_of("SparkListenerExecutorRemoved", F.struct("remove_reason", F.lit(True).alias("removed"))).alias("r"),
        F.max_by(F.col("event") == excluded, exclusion).alias("excluded")).where(
        F.col("r").isNotNull() | F.col("excluded")).select("app_id", "attempt_id", "executor_id", "r.*", "excluded")
    j = keyed(known).join(side(_task_totals_by_executor(log)), ["app_id", ATT, "executor_id"], "left")
    tasks = z("tasks")
    return j.select(
        "app_id", "attempt_id", "executor_id",
        F.coalesce("removed", F.lit(False)).alias("removed"), "remove_reason",
        F.coalesce("excluded", F.lit(False)).alias("excluded"),
        tasks.alias("tasks"), z("failed_tasks").alias("failed_tasks"),
        F.when(tasks > 0, z("failed_tasks") / tasks).alias("failed_rate"))


def app_summary(log: EventLog) -> DataFrame:
    """Per attempt: jobs, failures, stage attempts, tasks, executor time, executors, time span."""
    e = log.lines("facts").where(F.col("event").isNotNull())
    is_task = F.col("event") == "SparkListenerTaskEnd"
    g = e.groupBy("app_id", "attempt_id").agg(
        F.count_if(F.col("event") == "SparkListenerJobStart").alias("jobs"),
        F.count_if("job_failed").alias("failed_jobs"),
        F.count_if(F.col("event") == "SparkListenerStageSubmitted").alias("stage_attempts"),
        F.count_if(is_task).alias("tasks"),
        F.count_if("task_failed").alias("failed_tasks"),
        F.coalesce(F.sum("task_run_time"), F.lit(0)).cast("long").alias("executor_run_time_ms"),
        F.count_distinct("executor_added").alias("executors"),
        F.min("t_min").alias("first_ms"), F.max("t_max").alias("last_ms"))
    return g.select("app_id", "attempt_id", "jobs", "failed_jobs", "stage_attempts", "tasks",
                    "failed_tasks", "executor_run_time_ms", "executors",
                    F.timestamp_millis("first_ms").alias("first_event_time"),
                    F.timestamp_millis("last_ms").alias("last_event_time"))


def bad_lines(log: EventLog) -> DataFrame:
    """Lines that are not events: a cut tail of a running attempt's last file, or corruption."""
    lines = log.only("bad_line").lines("bad_line")
    attempts = side(lines.groupBy("app_id", "attempt_id").agg(
        F.max("file_index").alias("last_file"),
        F.max(F.coalesce(F.col("event") == "SparkListenerApplicationEnd", F.lit(False))).alias("ended")))
    last_line = lines.groupBy("log_path").agg(F.max("line_no").alias("last_line"))
    bad = keyed(lines.where(F.col("event").isNull()))
    j = bad.join(attempts, ["app_id", ATT], "left").join(last_line, "log_path", "left")
    tail = ((F.col("file_index") == F.col("last_file")) & (F.col("line_no") == F.col("last_line"))
            & ~F.coalesce(F.col("ended"), F.lit(False)))
    return j.select("log_path", "line_no", "line",
                    F.when(tail, "cut_tail").otherwise("corrupt").alias("kind"))


def stage_durations(log: EventLog) -> DataFrame:
    """Completed stage attempts with their wall-clock duration."""
    s = stages(log).where(F.col("status") == "complete")
    return s.select("app_id", "attempt_id", "stage_id", "stage_attempt_id", "name",
                    ms_between(F.col("submission_time"), F.col("completion_time"))
                    .alias("duration_ms")).where(F.col("duration_ms").isNotNull())


def stage_runtime_anomaly(log: EventLog, min_history: int = 5, factor: float = 3.0,
                          mads: float = 5.0, accuracy: int = 10_000) -> DataFrame:
    """Stage attempts far slower than is typical for stages of the same name.

    Typical time is the median duration per stage name and its spread the
    median absolute deviation, both from approximate percentiles that merge
    across tasks. An attempt is flagged when its name has at least
    ``min_history`` completed attempts and it exceeds both ``factor`` times the
    median and the median plus ``mads`` deviations.
    """
    d = stage_durations(log)
    med = d.groupBy("name").agg(F.count("*").alias("history"),
                                F.percentile_approx("duration_ms", 0.5, accuracy).alias("median_ms"))
    dev = d.join(med, "name").withColumn("abs_dev", F.abs(F.col("duration_ms") - F.col("median_ms")))
    mad = dev.groupBy("name").agg(F.percentile_approx("abs_dev", 0.5, accuracy).alias("mad_ms"))
    j = dev.join(mad, "name")
    spread = F.greatest(F.col("mad_ms"), F.lit(1))
    flagged = j.where((F.col("history") >= min_history)
                      & (F.col("duration_ms") > F.col("median_ms") * factor)
                      & (F.col("duration_ms") > F.col("median_ms") + spread * mads))
    return flagged.select(
        "app_id", "attempt_id", "stage_id", "stage_attempt_id", "name", "duration_ms",
        F.col("median_ms").cast("long").alias("expected_ms"), F.col("mad_ms").cast("long"),
        "history", ((F.col("duration_ms") - F.col("median_ms")) / spread).alias("score"))


def executor_utilization(log: EventLog) -> DataFrame:
    """Busy task time over available core time for every executor (not the driver).

    An executor is available from its ExecutorAdded to its ExecutorRemoved,
    or to the attempt's last event time while it is still active; busy time
    is the sum of its tasks' Finish - Launch. Low values point at idle
    capacity, values near 1 at saturated executors.
    """
    log = log.only("executor", "task", "facts")
    ex = executors(log).where(F.col("executor_id") != "driver")
    span = app_summary(log).select("app_id", "attempt_id", "last_event_time")
    j = keyed(ex).join(side(span), ["app_id", ATT], "left")
    end = F.coalesce(F.col("remove_time"), F.col("last_event_time"))
    alive_ms = ms_between(F.col("add_time"), end)
    capacity = alive_ms * F.col("total_cores")
    return j.select(
        "app_id", "attempt_id", "executor_id", "host", "total_cores", "add_time",
        end.alias("end_time"), alive_ms.alias("alive_ms"),
        F.col("total_duration_ms").alias("busy_ms"),
        F.when(capacity > 0, F.col("total_duration_ms") / capacity).alias("utilization"))


# DuckDB: distinct event lines with their application, attempt and short event
# name, shared by the SQL checks below.
EVENT_LINES_SQL = r"""d AS (
  SELECT * FROM event_log_lines
  QUALIFY row_number() OVER (PARTITION BY log_path, line_no ORDER BY ingested_at DESC) = 1),
p AS (
  SELECT *, CASE WHEN regexp_matches(log_path, '/eventlog_v2_([^/]+)/events_([0-9]+)_[^/]*$')
      THEN regexp_extract(log_path, '/eventlog_v2_([^/]+)/events_([0-9]+)_[^/]*$', 1)
      ELSE regexp_extract(log_path, '/([^/.]+)[^/]*$', 1) END AS ident
  FROM d),
ev AS (
  SELECT *,
    CASE WHEN regexp_matches(ident, '^application_[0-9]+_[0-9]+')
      THEN regexp_extract(ident, '^(application_[0-9]+_[0-9]+)', 1)
      ELSE regexp_extract(ident, '^([^_]+)', 1) END AS app_id,
    nullif(CASE WHEN regexp_matches(ident, '^application_[0-9]+_[0-9]+')
      THEN regexp_extract(ident, '^application_[0-9]+_[0-9]+_(.+)$', 1)
      ELSE regexp_extract(ident, '^[^_]+_(.+)$', 1) END, '') AS attempt_id,
    regexp_replace(json_extract_string(line, '$.Event'), '^.*\.', '') AS event
  FROM p
  WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
    AND json_type(line::JSON, '$.Event') = 'VARCHAR')"""

HISTORY_EVENTS_SQL = f"""WITH {EVENT_LINES_SQL}
SELECT app_id, attempt_id, event, count(*) AS n FROM ev GROUP BY ALL"""

HISTORY_FAILED_TASK_REASONS_SQL = f"""WITH {EVENT_LINES_SQL},
t AS (SELECT app_id, attempt_id, json_extract_string(line, '$."Task End Reason".Reason') AS reason,
        json_extract_string(line, '$."Task End Reason"."Class Name"') AS exception_class,
        CAST(json_extract(line, '$."Stage ID"') AS INT) AS s,
        CAST(json_extract(line, '$."Stage Attempt ID"') AS INT) AS a
      FROM ev WHERE event = 'SparkListenerTaskEnd')
SELECT app_id, attempt_id, reason, exception_class, count(*) AS tasks,
  count(DISTINCT (s, a)) AS stages
FROM t WHERE reason IS DISTINCT FROM 'Success' GROUP BY ALL"""

HISTORY_STAGE_ATTEMPTS_SQL = f"""WITH {EVENT_LINES_SQL},
t AS (SELECT app_id, attempt_id,
        CAST(json_extract(line, '$."Stage ID"') AS INT) AS stage_id,
        CAST(json_extract(line, '$."Stage Attempt ID"') AS INT) AS stage_attempt_id,
        json_extract_string(line, '$."Task End Reason".Reason') = 'Success' AS ok,
        coalesce(CAST(json_extract(line, '$."Task Info".Failed') AS BOOLEAN), false) AS f,
        coalesce(CAST(json_extract(line, '$."Task Info".Killed') AS BOOLEAN), false) AS k,
        line::JSON -> '$."Task Metrics"' AS m
      FROM ev WHERE event = 'SparkListenerTaskEnd'),
v AS (SELECT *,
        coalesce(CAST(m ->> '$."Executor Run Time"' AS BIGINT), 0) AS rt,
        coalesce(CAST(m ->> '$."Executor CPU Time"' AS BIGINT), 0) AS cpu,
        coalesce(CAST(m ->> '$."JVM GC Time"' AS BIGINT), 0) AS gc,
        coalesce(CAST(m ->> '$."Result Size"' AS BIGINT), 0) AS rs,
        coalesce(CAST(m ->> '$."Input Metrics"."Bytes Read"' AS BIGINT), 0) AS ib,
        coalesce(CAST(m ->> '$."Input Metrics"."Records Read"' AS BIGINT), 0) AS ir,
        coalesce(CAST(m ->> '$."Shuffle Read Metrics"."Remote Bytes Read"' AS BIGINT), 0)
          + coalesce(CAST(m ->> '$."Shuffle Read Metrics"."Local Bytes Read"' AS BIGINT), 0) AS srb,
        coalesce(CAST(m ->> '$."Shuffle Read Metrics"."Total Records Read"' AS BIGINT), 0) AS srr,
        coalesce(CAST(m ->> '$."Shuffle Write Metrics"."Shuffle Bytes Written"' AS BIGINT), 0) AS swb,
        coalesce(CAST(m ->> '$."Shuffle Write Metrics"."Shuffle Records Written"' AS BIGINT), 0) AS swr,
        coalesce(CAST(m ->> '$."Memory Bytes Spilled"' AS BIGINT), 0) AS ms,
        coalesce(CAST(m ->> '$."Disk Bytes Spilled"' AS BIGINT), 0) AS ds,
        coalesce(CAST(m ->> '$."Peak Execution Memory"' AS BIGINT), 0) AS peak
      FROM t)
SELECT app_id, attempt_id, stage_id, stage_attempt_id, count(*) AS tasks,
  count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE f AND NOT k) AS failed,
  count(*) FILTER (WHERE k) AS killed,
  CAST(sum(rt) AS BIGINT) AS executor_run_time_ms, CAST(sum(cpu) AS BIGINT) AS executor_cpu_time_ns,
  CAST(sum(gc) AS BIGINT) AS jvm_gc_time_ms, CAST(sum(rs) AS BIGINT) AS result_size,
  CAST(sum(ib) AS BIGINT) AS input_bytes, CAST(sum(ir) AS BIGINT) AS input_records,
  CAST(sum(srb) AS BIGINT) AS shuffle_read_bytes, CAST(sum(srr) AS BIGINT) AS shuffle_read_records,
  CAST(sum(swb) AS BIGINT) AS shuffle_write_bytes, CAST(sum(swr) AS BIGINT) AS shuffle_write_records,
  CAST(sum(ms) AS BIGINT) AS memory_spilled, CAST(sum(ds) AS BIGINT) AS disk_spilled,
  CAST(max(peak) AS BIGINT) AS peak_execution_memory
FROM v GROUP BY ALL"""
