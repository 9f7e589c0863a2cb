"""Explanations drawn from the job history: timelines, failed jobs, idle capacity, changed settings.

Like the views of :mod:`pinlake.operators.history`, every function takes an
:class:`~pinlake.sources.eventlog.EventLog`, reads it once, and returns one
DataFrame keyed by ``app_id, attempt_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinlake.functions.columns import REDACTED, SECRET_PATTERN
from pinlake.operators.history import ATT, keyed, last_by_pos, last_of, side, started_jobs
from pinlake.sources.eventlog import EventLog

ATTEMPT = ("app_id", "attempt_id")
HOUR_MS = 3_600_000


def _outcome(ended: Column, failed: Column) -> Column:
    return F.when(~ended, "running").when(F.coalesce(failed, F.lit(False)), "failed").otherwise("ended")


def _idle_spans(jobs: DataFrame) -> DataFrame:
    """Spans between jobs of an attempt in which none ran. A job without an end runs for ever.

    Jobs that start together count as one, so the window sees one small row per
    different start time.
    """
    spans = jobs.where(F.col("start_time").isNotNull()).groupBy(*ATTEMPT, "start_time").agg(
        F.max(F.struct((F.col("outcome") == "running").alias("endless"), "end_time")).alias("until"))
    earlier = Window.partitionBy(*ATTEMPT).orderBy("start_time").rowsBetween(Window.unboundedPreceding, -1)
    gaps = spans.withColumn("busy", F.max("until").over(earlier)).where(
        ~F.col("busy.endless") & (F.col("busy.end_time") < F.col("start_time")))
    number = F.row_number().over(Window.partitionBy(*ATTEMPT).orderBy("start_time"))
    return gaps.select(*ATTEMPT, F.lit("idle").alias("kind"), number.cast("string").alias("item_id"),
                       F.col("busy.end_time").alias("start_time"), F.col("start_time").alias("end_time"),
                       F.lit("ended").alias("outcome"))


def application_timeline(log: EventLog) -> DataFrame:
    """When SQL executions, jobs, stages and executors started and ended, and when no job ran.

    Meant for a log that was read for one application. ``kind`` is ``sql``,
    ``job``, ``stage``, ``executor`` or ``idle``; ``outcome`` is ``running``
    (no end yet), ``failed`` or ``ended``.
    """
    log = log.only("execution", "job", "stage", "executor")

    def items(kind: str, found: DataFrame, item: Column, start: str, end: str, failed: Column) -> DataFrame:
        return found.where(F.col("s").isNotNull()).select(
            *ATTEMPT, F.lit(kind).alias("kind"), item.cast("string").alias("item_id"), F.col(start).alias("start_time"),
            F.col(end).alias("end_time"), _outcome(F.col("e").isNotNull(), failed).alias("outcome"))

    sql = log.executions_raw().groupBy(*ATTEMPT, "execution_id").agg(
        last_of("SparkListenerSQLExecutionStart", F.struct("ts")).alias("s"),
        last_of("SparkListenerSQLExecutionEnd", F.struct("ts", "error_message")).alias("e"))
    jobs = started_jobs(log).select(
        *ATTEMPT, "job_id", F.struct("submission_time").alias("s"),
        F.when(F.col("ended"), F.struct("completion_time", "result")).alias("e"))
    stages = log.stages_raw().groupBy(*ATTEMPT, "stage_id", "stage_attempt_id").agg(
        last_of("SparkListenerStageSubmitted", F.struct("submission_time")).alias("s"),
        last_of("SparkListenerStageCompleted", F.struct("completion_time", "failure_reason")).alias("e"))
    executors = log.executors_raw().groupBy(*ATTEMPT, "executor_id").agg(
        last_of("SparkListenerExecutorAdded", F.struct("ts")).alias("s"),
        last_of("SparkListenerExecutorRemoved", F.struct("ts")).alias("e"))
    job_items = items("job", jobs, F.col("job_id"), "s.submission_time", "e.completion_time",
                      F.col("e.result") == "JobFailed")
    return (
        items("sql", sql, F.col("execution_id"), "s.ts", "e.ts", F.length("e.error_message") > 0)
        .unionByName(job_items)
        .unionByName(items("stage", stages, F.concat_ws(".", "stage_id", "stage_attempt_id"), "s.submission_time",
                           "e.completion_time", F.col("e.failure_reason").isNotNull()))
        .unionByName(items("executor", executors, F.col("executor_id"), "s.ts", "e.ts", F.lit(False)))
        .unionByName(_idle_spans(job_items)))


def job_failure_diagnosis(log: EventLog) -> DataFrame:
    """Every failed job with the stage attempt that broke it and the task that kept failing there.

    The failing attempt is the latest one of the job's stages that failed before
    the job ended. Failures are counted per task index where they are read, so
    tasks never meet jobs, only one row per stage attempt does.
    """
    log = log.only("job", "stage", "task")
    jobs = started_jobs(log, with_start=False).where(F.col("result") == "JobFailed")
    failed = log.stages_raw().where(
        (F.col("event") == "SparkListenerStageCompleted") & F.col("failure_reason").isNotNull()).select(
        "app_id", F.coalesce("attempt_id", F.lit("")).alias(ATT), "stage_id", "stage_attempt_id", "failure_reason",
        F.col("completion_time").alias("stage_end"))
    tries = keyed(jobs).select("app_id", ATT, "job_id", "completion_time", F.explode("stage_ids").alias("stage_id")).join(
        failed, ["app_id", ATT, "stage_id"]).where(F.col("stage_end") <= F.col("completion_time"))
    broken = tries.groupBy("app_id", ATT, "job_id").agg(
        F.max(F.struct("stage_end", "stage_id", "stage_attempt_id", "failure_reason")).alias("b"))
    last = F.struct("finish_ms", "task_id")
    per_index = log.tasks().where(F.col("is_failed")).groupBy(*ATTEMPT, "stage_id", "stage_attempt_id", "index").agg(
        F.count("*").alias("failures"), F.count_distinct("executor_id").alias("executors"),
        F.max_by(F.struct("reason", "exception_class"), last).alias("last"))
    worst = side(per_index).groupBy("app_id", ATT, "stage_id", "stage_attempt_id").agg(
        F.max_by(F.struct("index", "failures", "executors", "last"), F.struct("failures", -F.col("index"))).alias("t"))
    found = keyed(jobs).join(broken, ["app_id", ATT, "job_id"], "left").select(
        *ATTEMPT, ATT, "job_id", "completion_time", "message", "b.stage_id", "b.stage_attempt_id",
        F.col("b.failure_reason").alias("stage_reason"))
    return found.join(worst, ["app_id", ATT, "stage_id", "stage_attempt_id"], "left").select(
        *ATTEMPT, "job_id", "completion_time", "message", "stage_id", "stage_attempt_id", "stage_reason",
        F.col("t.index").alias("task_index"), "t.failures", "t.executors", F.col("t.last.reason").alias("task_reason"),
        "t.last.exception_class")


def _hours(start: Column, end: Column) -> Column:
    """The UTC hours that the span from ``start`` up to ``end`` (milliseconds) touches, as their first millisecond."""
    return F.explode(F.transform(
        F.sequence(F.floor(start / HOUR_MS), F.floor((end - 1) / HOUR_MS)), lambda h: h * HOUR_MS))


def _within(start: str, end: str) -> Column:
    """Milliseconds of a span that lie in the hour ``hour``."""
    return F.least(end, F.col("hour") + HOUR_MS) - F.greatest(start, "hour")


def executor_utilization_hourly(log: EventLog) -> DataFrame:
    """Busy task time over available core time of every executor (not the driver) per UTC hour, idle ones included.

    An executor lives from its first addition to its last removal, else to the
    end of the attempt, else to the finish of the attempt's last task.
    """
    log = log.only("application", "executor", "task")
    tasks = log.tasks().select(*ATTEMPT, "executor_id", "launch_ms", "finish_ms")
    ended = log.applications().where(F.col("event") == "SparkListenerApplicationEnd").groupBy(*ATTEMPT).agg(
        F.max(F.unix_millis("ts")).alias("ended"))
    last_task = tasks.groupBy(*ATTEMPT).agg(F.max("finish_ms").alias("last_task"))
    added, removed = (F.col("event") == f"SparkListenerExecutor{e}" for e in ("Added", "Removed"))
    lives = log.executors_raw().where(F.col("executor_id") != "driver").groupBy(*ATTEMPT, "executor_id").agg(
        F.min(F.when(added, F.unix_millis("ts"))).alias("born"), F.max(F.when(removed, F.unix_millis("ts"))).alias("removed"),
        last_of("SparkListenerExecutorAdded", F.col("total_cores")).alias("total_cores"))
    lives = keyed(lives).join(side(ended), ["app_id", ATT], "left").join(side(last_task), ["app_id", ATT], "left").select(
        *ATTEMPT, ATT, "executor_id", "total_cores", "born",
        F.coalesce("removed", "ended", "last_task").alias("died")).where(F.col("died") > F.col("born"))
    hours = lives.select("*", _hours(F.col("born"), F.col("died")).alias("hour"))
    busy = side(tasks).join(lives.drop("attempt_id", "total_cores"), ["app_id", ATT, "executor_id"]).select(
        "app_id", ATT, "executor_id", F.greatest("launch_ms", "born").alias("from"), F.least("finish_ms", "died").alias("to")
    ).where(F.col("to") > F.col("from")).select("*", _hours(F.col("from"), F.col("to")).alias("hour")).groupBy(
        "app_id", ATT, "executor_id", "hour").agg(F.sum(_within("from", "to")).alias("busy_ms"))
    available = _within("born", "died") * F.col("total_cores")
    return hours.join(busy, ["app_id", ATT, "executor_id", "hour"], "left").select(
        *ATTEMPT, "executor_id", F.timestamp_millis("hour").alias("hour_start"), "total_cores",
        available.alias("available_core_ms"), F.coalesce("busy_ms", F.lit(0)).alias("busy_ms")).withColumn(
        "utilization", F.when(F.col("available_core_ms") > 0, F.col("busy_ms") / F.col("available_core_ms")))


def environment_changes(log: EventLog) -> DataFrame:
    """Spark properties that differ between one run of an application and the run before, secrets masked.

    Runs of one name are ordered by their start. Only their ids pass through the
    window; the properties are joined to each pair of neighbours afterwards.
    """
    log = log.only("application", "environment")
    starts = log.applications().where(F.col("event") == "SparkListenerApplicationStart").groupBy(*ATTEMPT).agg(
        last_by_pos(F.struct("app_name", "ts")).alias("s")).select(*ATTEMPT, "s.*")
    settings = side(log.environment_raw().groupBy(*ATTEMPT).agg(last_by_pos(F.struct("spark")).alias("e"))).select(
        "app_id", ATT, F.coalesce("e.spark", F.create_map().cast("map<string,string>")).alias("settings"))
    known = keyed(starts).join(settings.select("app_id", ATT), ["app_id", ATT])
    before = F.lag(F.struct("app_id", "attempt_id", ATT)).over(Window.partitionBy("app_name").orderBy("ts", *ATTEMPT))
    pairs = known.withColumn("p", before).where(F.col("p").isNotNull()).select(
        "app_name", *ATTEMPT, ATT, F.col("p.app_id").alias("previous_app_id"),
        F.col("p.attempt_id").alias("previous_attempt_id"), F.col(f"p.{ATT}").alias("previous_att"))
    old = settings.select(F.col("app_id").alias("previous_app_id"), F.col(ATT).alias("previous_att"),
                          F.col("settings").alias("old"))
    both = pairs.join(settings, ["app_id", ATT]).join(old, ["previous_app_id", "previous_att"])
    keys = F.array_union(F.map_keys("old"), F.map_keys("settings"))
    rows = both.select("app_name", *ATTEMPT, "previous_app_id", "previous_attempt_id", F.inline(F.transform(
        keys, lambda k: F.struct(k.alias("key"), F.element_at("old", k).alias("old_value"),
                                 F.element_at("settings", k).alias("new_value"),
                                 (F.map_contains_key("old", k) != F.map_contains_key("settings", k)).alias("lone")))))

    def shown(value: str) -> Column:
        secret = F.col("key").rlike(SECRET_PATTERN) | F.col(value).rlike(SECRET_PATTERN)
        return F.when(F.col(value).isNotNull() & secret, REDACTED).otherwise(F.col(value)).alias(value)

    return rows.where(F.col("lone") | ~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "app_name", *ATTEMPT, "previous_app_id", "previous_attempt_id", "key", shown("old_value"), shown("new_value"))


def sql_plans(log: EventLog, ids_per_share: int = 1000) -> DataFrame:
    """Every SQL execution's final plan text and its position in the list of its attempt.

    Positions follow the execution ids without gaps. They are counted within
    shares of neighbouring ids and shifted by the sizes of the shares before, so
    that an attempt with millions of executions is not one window task.
    """
    start, update = "SparkListenerSQLExecutionStart", "SparkListenerSQLAdaptiveExecutionUpdate"
    known = log.only("plan_text").plans_raw().groupBy(*ATTEMPT, "execution_id").agg(
        last_of(start, F.struct("description", "plan")).alias("s"), last_of(update, F.struct("plan")).alias("u"),
        F.count_if(F.col("event") == update).cast("int").alias("replans")).where(F.col("s").isNotNull())
    known = keyed(known).withColumn("share", F.floor(F.col("execution_id") / ids_per_share))
    earlier = Window.partitionBy("app_id", ATT).orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = known.groupBy("app_id", ATT, "share").agg(F.count("*").alias("n")).select(
        "app_id", ATT, "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("app_id", ATT, "share").orderBy("execution_id")) - 1
    return known.withColumn("own", own).join(shares, ["app_id", ATT, "share"]).select(
        *ATTEMPT, "execution_id", (F.col("before") + F.col("own")).cast("int").alias("position"), "s.description",
        F.coalesce("u.plan", "s.plan").alias("plan"), "replans")
