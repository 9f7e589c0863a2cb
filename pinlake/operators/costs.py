"""Where the time of jobs and the work of SQL executions went, from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinlake.operators.history import ATT, keyed, last_by_pos, side, started_jobs
from pinlake.sources.eventlog import EventLog

ATTEMPT = ("app_id", "attempt_id")


def running_time(spans: DataFrame, keys: list[str], slice_ms: int = 60_000) -> DataFrame:
    """For how many milliseconds (``ms``) how many spans (``running``) of a key were open at once.

    Starts and ends are added up per millisecond first. They are then put in
    order within slices of time, and each slice starts with what the slices before
    it left open, so that a key with very many spans is not one window task.
    """
    steps = spans.select(*keys, F.inline(F.array(
        F.struct(F.col("from").alias("t"), F.lit(1).alias("step")), F.struct(F.col("to").alias("t"), F.lit(-1).alias("step")),
    ))).groupBy(*keys, "t").agg(F.sum("step").alias("step")).withColumn("slice", F.floor(F.col("t") / slice_ms))
    order = Window.partitionBy(*keys).orderBy("slice")
    slices = steps.groupBy(*keys, "slice").agg(F.sum("step").alias("net"), F.min("t").alias("first")).select(
        *keys, "slice", F.lead("first").over(order).alias("next"),
        F.coalesce(F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = Window.partitionBy(*keys, "slice").orderBy("t")
    return steps.join(slices, [*keys, "slice"]).select(
        *keys, (F.col("before") + F.sum("step").over(within)).alias("running"),
        (F.coalesce(F.lead("t").over(within), "next") - F.col("t")).alias("ms")).where("running > 0")


def job_time_breakdown(log: EventLog) -> DataFrame:
    """The time of every finished job: waiting, with one task running, and with several; and its slowest stage.

    Tasks of all attempts of the job's stages count, as far as they ran between
    its submission and its completion.
    """
    log = log.only("job", "task")
    jobs = keyed(started_jobs(log).where("ended")).select(
        *ATTEMPT, ATT, "job_id", F.unix_millis("submission_time").alias("start"), F.unix_millis("completion_time").alias("end"),
        "stage_ids")
    stages = jobs.select("app_id", ATT, "job_id", "start", "end", F.explode(F.array_distinct("stage_ids")).alias("stage_id"))
    tasks = side(log.tasks().select(*ATTEMPT, "stage_id", "launch_ms", "finish_ms"))
    job = ["app_id", ATT, "job_id"]
    spans = tasks.join(stages, ["app_id", ATT, "stage_id"]).select(
        *job, "stage_id", F.greatest("launch_ms", "start").alias("from"), F.least("finish_ms", "end").alias("to")).where(
        F.col("to") > F.col("from"))
    shares = running_time(spans, job).groupBy(*job).agg(
        F.sum(F.when(F.col("running") == 1, F.col("ms"))).alias("lone"),
        F.sum(F.when(F.col("running") > 1, F.col("ms"))).alias("parallel"))
    slowest = running_time(spans, [*job, "stage_id"]).groupBy(*job, "stage_id").agg(F.sum("ms").alias("ms")).groupBy(*job).agg(
        F.max(F.struct("ms", (-F.col("stage_id")).alias("neg"))).alias("s"))
    duration, lone, parallel = F.col("end") - F.col("start"), F.coalesce("lone", F.lit(0)), F.coalesce("parallel", F.lit(0))
    return jobs.join(shares, job, "left").join(slowest, job, "left").select(
        *ATTEMPT, F.col("job_id").cast("int"), duration.alias("duration_ms"), (duration - lone - parallel).alias("waiting_ms"),
        lone.alias("lone_ms"), parallel.alias("parallel_ms"), (-F.col("s.neg")).cast("int").alias("slowest_stage_id"),
        F.col("s.ms").alias("slowest_stage_ms"))


def sql_execution_costs(log: EventLog) -> DataFrame:
    """The cluster time and data that the tasks of every SQL execution used; a null id holds all other tasks.

    Tasks are added up per stage where they are read. A stage that several jobs
    list is charged to the first of them.
    """
    log = log.only("execution", "job", "task")
    jobs = started_jobs(log).select(
        *ATTEMPT, "job_id", "stage_ids", F.col("properties")["spark.sql.execution.id"].try_cast("bigint").alias("execution_id"))
    owners = side(jobs).select("app_id", ATT, F.explode("stage_ids").alias("stage_id"), "job_id", "execution_id").groupBy(
        "app_id", ATT, "stage_id").agg(F.min(F.struct("job_id", "execution_id")).getField("execution_id").alias("execution_id"))
    took = F.col("finish_ms") - F.col("launch_ms")
    sums = {
        "tasks": F.lit(1), "task_ms": took, "wasted_ms": F.when(~F.coalesce("is_success", F.lit(False)), took),
        "cpu_ns": F.col("cpu_time"), "input_bytes": F.col("input_bytes"), "shuffle_read_bytes": F.col("shuffle_read_bytes"),
        "shuffle_write_bytes": F.col("shuffle_write_bytes"), "disk_spilled": F.col("disk_spilled")}
    per_stage = keyed(log.tasks().groupBy(*ATTEMPT, "stage_id").agg(*[F.sum(c).alias(name) for name, c in sums.items()]))
    spent = per_stage.join(owners, ["app_id", ATT, "stage_id"], "left").select(*ATTEMPT, "execution_id", *sums)
    described = log.executions_raw().where(F.col("event") == "SparkListenerSQLExecutionStart").groupBy(
        *ATTEMPT, "execution_id").agg(last_by_pos(F.col("description")).alias("description"))
    named = jobs.where(F.col("execution_id").isNotNull()).select(*ATTEMPT, "execution_id")
    every = described.unionByName(named, allowMissingColumns=True).unionByName(spent, allowMissingColumns=True)
    return every.groupBy(*ATTEMPT, "execution_id").agg(
        F.max("description").alias("description"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums])
