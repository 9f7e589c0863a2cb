"""Spark event logs landed as lines: path parsing, validation and typed decoding in one pass.

A landed line is ``(log_path, line_no, line, ingested_at)``. The application
id and attempt come only from the path:

* rolled logs   ``.../eventlog_v2_<app>[_<attempt>]/events_<n>_<app>[_<attempt>][.codec]``
* single files  ``.../<app>[_<attempt>][.codec][.inprogress]``

A line is an event when it is one JSON object with a text ``Event`` field.
Event order within an attempt is ``(file_index, line_no)``.

A view names the event families it needs with ``EventLog.only``. Lines of other
families are dropped by a substring test, the rest is parsed once with an
explicit schema, and what was decoded is dealt out by line so that a line that
landed twice counts once. Everything the view then groups or joins starts from
that one exchange, so the log is read once and raw text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinlake.functions.columns import sole_object

_ROLLED = r"/eventlog_v2_([^/]+)/events_([0-9]+)_[^/]*$"
_SINGLE = r"/([^/.]+)[^/]*$"
_YARN = r"^(application_[0-9]+_[0-9]+)(?:_(.+))?$"
_PLAIN = r"^([^_]+)(?:_(.+))?$"

KEYS = ("app_id", "attempt_id", "log_path", "line_no", "file_index")


def short_event(name: Column) -> Column:
    """Event name without a dotted package prefix."""
    return F.regexp_replace(name, r"^.*\.", "")


def path_columns(path: Column) -> list[Column]:
    """app_id, attempt_id (null when absent) and file_index parsed from a log path."""
    rolled = path.rlike(_ROLLED)
    ident = F.when(rolled, F.regexp_extract(path, _ROLLED, 1)).otherwise(
        F.regexp_extract(path, _SINGLE, 1))
    yarn = ident.rlike(_YARN)
    app = F.when(yarn, F.regexp_extract(ident, _YARN, 1)).otherwise(
        F.regexp_extract(ident, _PLAIN, 1))
    attempt = F.when(yarn, F.regexp_extract(ident, _YARN, 2)).otherwise(
        F.regexp_extract(ident, _PLAIN, 2))
    index = F.when(rolled, F.regexp_extract(path, _ROLLED, 2).try_cast("int")).otherwise(F.lit(1))
    return [app.alias("app_id"), F.when(attempt != "", attempt).alias("attempt_id"),
            index.alias("file_index")]


def whole_object(line: Column, fields: dict[str, str]) -> Column:
    """What a line holds if it is exactly one JSON object: ``event_full`` and the decoded ``e``.

    ``event_full`` is null if anything stands before or after the object, or if
    its ``Event`` is not text.
    """
    def named(e: Column) -> Column:
        event = e.getField("Event")
        text = F.when(F.schema_of_variant(event) == "STRING", F.try_variant_get(event, "$", "string"))
        return F.struct(text.alias("event_full"), e.alias("e"))

    return F.get(F.transform(F.array(sole_object(line, {"Event": "VARIANT", **fields})), named), F.lit(0))


def event_name(line: Column) -> Column:
    """The full Event name of a valid event line, else null."""
    return whole_object(line, {}).getField("event_full")


_BLOCK_MANAGER = "STRUCT<`Executor ID`: STRING, `Host`: STRING, `Port`: INT>"
_TEXTS = "MAP<STRING, STRING>"
#: Types of the top-level event fields that are decoded; none is inferred.
FIELDS = {
    "App Name": "STRING", "App ID": "STRING", "Timestamp": "BIGINT", "User": "STRING", "ExitCode": "INT",
    "Spark Version": "STRING",
    "Job ID": "INT", "Submission Time": "BIGINT", "Completion Time": "BIGINT", "Stage IDs": "ARRAY<INT>",
    "Stage Infos": "ARRAY<STRUCT<`Stage ID`: INT, `Stage Attempt ID`: INT, `Stage Name`: STRING, "
                   "`Number of Tasks`: INT>>",
    "Properties": _TEXTS, "Job Result": "STRUCT<`Result`: STRING, `Exception`: STRUCT<`Message`: STRING>>",
    "Stage Info": "STRUCT<`Stage ID`: INT, `Stage Attempt ID`: INT, `Stage Name`: STRING, `Number of Tasks`: INT, "
                  "`Submission Time`: BIGINT, `Completion Time`: BIGINT, `Failure Reason`: STRING>",
    "Stage ID": "INT", "Stage Attempt ID": "INT",
    "Task End Reason": "STRUCT<`Reason`: STRING, `Class Name`: STRING>",
    "Task Info": "STRUCT<`Task ID`: BIGINT, `Index`: INT, `Attempt`: INT, `Executor ID`: STRING, `Host`: STRING, "
                 "`Launch Time`: BIGINT, `Finish Time`: BIGINT, `Failed`: BOOLEAN, `Killed`: BOOLEAN>",
    "Task Metrics": "STRUCT<`Executor Run Time`: BIGINT, `Executor CPU Time`: BIGINT, `JVM GC Time`: BIGINT, "
                    "`Result Size`: BIGINT, `Peak Execution Memory`: BIGINT, `Memory Bytes Spilled`: BIGINT, "
                    "`Disk Bytes Spilled`: BIGINT, `Input Metrics`: STRUCT<`Bytes Read`: BIGINT, `Records Read`: BIGINT>, "
                    "`Shuffle Read Metrics`: STRUCT<`Remote Bytes Read`: BIGINT, `Local Bytes Read`: BIGINT, "
                    "`Total Records Read`: BIGINT>, `Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT, "
                    "`Shuffle Records Written`: BIGINT>>",
    "Executor ID": "STRING", "Executor Info": "STRUCT<`Host`: STRING, `Total Cores`: INT>",
    "Removed Reason": "STRING", "Block Manager ID": _BLOCK_MANAGER, "Maximum Memory": "BIGINT",
    "executorId": "STRING", "time": "BIGINT", "taskFailures": "INT", "processId": "STRING",
    "info": "STRUCT<`hostPort`: STRING, `cores`: INT>",
    "Block Updated Info": f"STRUCT<`Block Manager ID`: {_BLOCK_MANAGER}, `Block ID`: STRING, `Memory Size`: BIGINT, "
                          "`Disk Size`: BIGINT>",
    "RDD ID": "INT",
    "JVM Information": _TEXTS, "Spark Properties": _TEXTS, "Hadoop Properties": _TEXTS, "System Properties": _TEXTS,
    "Metrics Properties": _TEXTS, "Classpath Entries": _TEXTS,
    "executionId": "BIGINT", "description": "STRING", "errorMessage": "STRING",
    "physicalPlanDescription": "STRING", "sparkPlanInfo": "STRING", "accumUpdates": "ARRAY<ARRAY<BIGINT>>",
}

#: Part of ``Task Info``. It is larger than all the rest of a task, so only those who ask for it carry it along.
UPDATES = "Accumulables"
_WITH_UPDATES = FIELDS["Task Info"][:-1] + f", `{UPDATES}`: ARRAY<STRUCT<`ID`: BIGINT, `Name`: STRING, `Update`: STRING>>>"

_SQL_PLANS = ("SparkListenerSQLExecutionStart", "SparkListenerSQLAdaptiveExecutionUpdate")
#: Event families that are stored as tables: their events and fields.
TABLES = {
    "application": (("SparkListenerApplicationStart", "SparkListenerApplicationEnd", "SparkListenerLogStart"),
                    ("App Name", "App ID", "Timestamp", "User", "ExitCode", "Spark Version")),
    "job": (("SparkListenerJobStart", "SparkListenerJobEnd"),
            ("Job ID", "Submission Time", "Completion Time", "Stage IDs", "Stage Infos", "Properties", "Job Result")),
    "stage": (("SparkListenerStageSubmitted", "SparkListenerStageCompleted"), ("Stage Info",)),
    "task": (("SparkListenerTaskEnd",),
             ("Stage ID", "Stage Attempt ID", "Task End Reason", "Task Info", "Task Metrics")),
    "accumulator": (("SparkListenerTaskEnd",), (UPDATES,)),
    "executor": (("SparkListenerExecutorAdded", "SparkListenerExecutorRemoved", "SparkListenerBlockManagerAdded",
                  "SparkListenerExecutorExcluded", "SparkListenerExecutorUnexcluded",
                  "SparkListenerMiscellaneousProcessAdded"),
                 ("Executor ID", "Timestamp", "Executor Info", "Removed Reason", "Block Manager ID", "Maximum Memory",
                  "executorId", "time", "taskFailures", "processId", "info")),
    "block": (("SparkListenerBlockUpdated", "SparkListenerUnpersistRDD"), ("Block Updated Info", "RDD ID")),
    "environment": (("SparkListenerEnvironmentUpdate",),
                    ("JVM Information", "Spark Properties", "Hadoop Properties", "System Properties",
                     "Metrics Properties", "Classpath Entries")),
    "sql": ((*_SQL_PLANS, "SparkListenerSQLExecutionEnd", "SparkListenerDriverAccumUpdates"),
            ("executionId", "description", "time", "errorMessage", "physicalPlanDescription", "sparkPlanInfo",
             "accumUpdates")),
}
#: Smaller parts of those tables that some views get by with: the table, its events and fields.
PARTS = {
    "execution": ("sql", ("SparkListenerSQLExecutionStart", "SparkListenerSQLExecutionEnd"),
                  ("executionId", "description", "time", "errorMessage")),
    "plan_text": ("sql", _SQL_PLANS, ("executionId", "description", "physicalPlanDescription")),
} | {name: (name, *of) for name, of in TABLES.items()}
#: Parts that every line has: what an attempt summary adds up, and the text of lines that are no events.
EVERY_LINE = ("facts", "bad_line")
FACT_FIELDS = ("Timestamp", "time", "Submission Time", "Completion Time", "Job Result", "Stage Info", "Task Info",
               "Task Metrics", "Executor ID")


def _ms(c: Column) -> Column:
    return F.timestamp_millis(c)


def z(path: str) -> Column:
    """A metric that reads as 0 when the event carries no metrics."""
    return F.coalesce(F.col(path), F.lit(0)).cast("long")


def summary_facts(event: Column, e: Column) -> Column:
    """Per event line: the facts an attempt summary adds up, and its earliest and latest time.

    Times are the ``Timestamp``, ``time``, ``Submission Time`` and ``Completion
    Time`` fields, also inside ``Stage Info``, and ``Launch Time`` and ``Finish
    Time`` inside ``Task Info``; zero means unset.
    """
    info = e.getField("Task Info")
    stamps = F.filter(F.array(
        e.getField("Timestamp"), e.getField("time"), e.getField("Submission Time"),
        e.getField("Completion Time"), e.getField("Stage Info").getField("Submission Time"),
        e.getField("Stage Info").getField("Completion Time"),
        info.getField("Launch Time"), info.getField("Finish Time")), lambda v: v.isNotNull() & (v > 0))
    is_task = event == "SparkListenerTaskEnd"
    return F.struct(
        ((event == "SparkListenerJobEnd") & (e.getField("Job Result").getField("Result") == "JobFailed"))
        .alias("job_failed"),
        (is_task & F.coalesce(info.getField("Failed"), F.lit(False)) & ~F.coalesce(info.getField("Killed"), F.lit(False)))
        .alias("task_failed"),
        F.when(is_task, e.getField("Task Metrics").getField("Executor Run Time")).alias("task_run_time"),
        F.when(event == "SparkListenerExecutorAdded", e.getField("Executor ID")).alias("executor_added"),
        F.array_min(stamps).alias("t_min"), F.array_max(stamps).alias("t_max"))


def decode(lines: DataFrame, parts: tuple[str, ...]) -> DataFrame:
    """Lines with their path columns, ``event`` and a struct for each of ``parts``, parsed once.

    Unless a part covers every line, lines of other events are left out.
    """
    every = any(p in EVERY_LINE for p in parts)
    events = {e for p in parts if p in PARTS for e in PARTS[p][1]}
    names = {f for p in parts if p in PARTS for f in PARTS[p][2]} | set(FACT_FIELDS if "facts" in parts else ())
    if not every:
        mentioned = F.lit(False)
        for event in sorted(events):
            mentioned = mentioned | F.col("line").contains(event)
        lines = lines.where(mentioned)
    # The generator keeps later tests on the parsed line from being pushed below it, where they would parse it again.
    fields = {f: FIELDS[f] for f in FIELDS if f in names}
    if UPDATES in names:
        fields["Task Info"] = _WITH_UPDATES
    parsed = lines.select("log_path", "line_no", "ingested_at", "line",
                          F.inline(F.array(whole_object(F.col("line"), fields))))
    parsed = parsed.withColumn("event", short_event(F.col("event_full")))
    if not every:
        parsed = parsed.where(F.col("event").isin(*events))
    event, e = F.col("event"), F.col("e")

    def field(name: str) -> Column:
        if name == UPDATES:
            return e.getField("Task Info").getField(UPDATES).alias(name)
        value = e.getField(name)
        return (value.dropFields(UPDATES) if name == "Task Info" and UPDATES in names else value).alias(name)

    made = {
        "facts": lambda: F.when(event.isNotNull(), summary_facts(event, e)),
        "bad_line": lambda: F.when(event.isNull(), F.struct("line")),
    }
    return parsed.select(*path_columns(F.col("log_path")), "log_path", "line_no", "ingested_at", "event", *[
        (made[p]() if p in made else F.when(event.isin(*PARTS[p][1]), F.struct(*map(field, PARTS[p][2]))))
        .alias(p) for p in parts])


def latest_landing(decoded: DataFrame) -> DataFrame:
    """Each (log_path, line_no) once, as it landed last, in a struct ``r``.

    The struct is built before the exchange and taken apart after it, so all
    readers of the result share one exchange, whichever columns and rows they use.
    """
    return decoded.repartition("log_path", "line_no").groupBy("log_path", "line_no").agg(
        F.max_by(F.struct(*decoded.columns), "ingested_at").alias("r")).select("r")


def of_application(rows: DataFrame, app_id: str | None) -> DataFrame:
    """The lines of one application, told by their path before anything is parsed."""
    if app_id is None:
        return rows
    path = F.col("log_path")
    return rows.where(path.contains(app_id) & (path_columns(path)[0] == app_id))


class EventLog:
    """Typed views of one set of landed event-log lines.

    Built from raw lines (``from_lines``), or from the tables a previous ingest
    wrote (``from_ingested``), in which case nothing is parsed again and only the
    tables of the families asked for are read. With ``app_id`` it covers that
    application alone. Every method returns a lazy frame keyed by ``app_id,
    attempt_id`` plus the position ``file_index, line_no``.
    """

    def __init__(self, read: Callable[[tuple[str, ...]], DataFrame], parts: tuple[str, ...] = ()):
        self._read = read
        self._parts = parts
        self._rows = latest_landing(read(parts)) if parts else None

    @classmethod
    def from_lines(cls, lines: DataFrame, app_id: str | None = None) -> "EventLog":
        return cls(lambda parts: decode(of_application(lines, app_id), parts))

    @classmethod
    def from_ingested(cls, spark: SparkSession, root: str, app_id: str | None = None) -> "EventLog":
        """Views over the tables that the batch or streaming ingest wrote under ``root``."""

        def table(name: str) -> DataFrame:
            return of_application(spark.read.parquet(f"{root}/{name}"), app_id)

        def read(parts: tuple[str, ...]) -> DataFrame:
            keys = [*KEYS, "ingested_at", "event"]
            every = [p for p in parts if p in EVERY_LINE]
            found = [table("lines").select(*keys, *every)] if every else []
            for p in (p for p in parts if p in PARTS):
                name, events, fields = PARTS[p]
                found.append(table(name).where(F.col("event").isin(*events)).select(
                    *keys, F.struct(*[F.col(f"`{f}`") for f in fields]).alias(p)))
            rows = found[0]
            for other in found[1:]:
                rows = rows.unionByName(other, allowMissingColumns=True)
            events = [e for p in parts if p in PARTS for e in PARTS[p][1]]
            if len(found) == 1 or (not every and len(events) == len(set(events))):
                return rows
            # A line in several of these tables has a part of it in each.
            return rows.groupBy(*keys).agg(*[F.first(p, ignorenulls=True).alias(p) for p in parts])

        return cls(read)

    def only(self, *parts: str) -> "EventLog":
        """The log narrowed to some parts, which all views built on it read in one pass."""
        if self._rows is None:
            return EventLog(self._read, parts)
        if not set(parts) <= set(self._parts):
            raise ValueError(f"a log narrowed to {self._parts} does not hold {parts}")
        return self

    def lines(self, part: str) -> DataFrame:
        """Every line with its event name (null if it is no event) and the columns of one part."""
        return self.only(part)._rows.select(
            *[F.col(f"r.{k}") for k in (*KEYS, "ingested_at", "event")], F.col(f"r.{part}.*"))

    def events(self) -> DataFrame:
        return self.lines("bad_line").where(F.col("event").isNotNull()).drop("line")

    def bad_lines(self) -> DataFrame:
        return self.lines("bad_line").where(F.col("event").isNull())

    def family(self, name: str) -> DataFrame:
        """The events of one part, with its decoded fields in ``e``."""
        rows = self.only(name)._rows
        return rows.where(F.col("r.event").isin(*PARTS[name][1])).select(
            *[F.col(f"r.{k}") for k in (*KEYS, "event")], F.col(f"r.{name}").alias("e"))

    # -- decoded families --------------------------------------------------------

    def applications(self) -> DataFrame:
        f = self.family("application")
        return f.select(*KEYS, "event", F.col("e.`App Name`").alias("app_name"),
                        F.col("e.`User`").alias("spark_user"),
                        _ms(F.col("e.`Timestamp`")).alias("ts"),
                        F.col("e.`ExitCode`").alias("exit_code"),
                        F.col("e.`Spark Version`").alias("spark_version"))

    def jobs_raw(self) -> DataFrame:
        f = self.family("job")
        return f.select(*KEYS, "event", F.col("e.`Job ID`").alias("job_id"),
                        _ms(F.col("e.`Submission Time`")).alias("submission_time"),
                        _ms(F.col("e.`Completion Time`")).alias("completion_time"),
                        F.col("e.`Stage IDs`").alias("stage_ids"),
                        F.col("e.`Stage Infos`").alias("stage_infos"),
                        F.col("e.`Properties`").alias("properties"),
                        F.col("e.`Job Result`.`Result`").alias("result"),
                        F.col("e.`Job Result`.`Exception`.`Message`").alias("message"))

    def stages_raw(self) -> DataFrame:
        f = self.family("stage")
        s = "e.`Stage Info`"
        return f.select(*KEYS, "event", F.col(f"{s}.`Stage ID`").alias("stage_id"),
                        F.col(f"{s}.`Stage Attempt ID`").alias("stage_attempt_id"),
                        F.col(f"{s}.`Stage Name`").alias("name"),
                        F.col(f"{s}.`Number of Tasks`").alias("num_tasks"),
                        _ms(F.col(f"{s}.`Submission Time`")).alias("submission_time"),
                        _ms(F.col(f"{s}.`Completion Time`")).alias("completion_time"),
                        F.col(f"{s}.`Failure Reason`").alias("failure_reason"))

    def tasks(self) -> DataFrame:
        """One row per TaskEnd with outcome flags and metrics (null metrics read as 0)."""
        f = self.family("task")
        i, m = "e.`Task Info`", "e.`Task Metrics`"
        failed = F.coalesce(F.col(f"{i}.`Failed`"), F.lit(False))
        killed = F.coalesce(F.col(f"{i}.`Killed`"), F.lit(False))
        reason = F.col("e.`Task End Reason`.`Reason`")
        return f.select(
            *KEYS,
            F.col("e.`Stage ID`").alias("stage_id"),
            F.col("e.`Stage Attempt ID`").alias("stage_attempt_id"),
            reason.alias("reason"),
            F.col("e.`Task End Reason`.`Class Name`").alias("exception_class"),
            F.col(f"{i}.`Task ID`").alias("task_id"), F.col(f"{i}.`Index`").alias("index"),
            F.col(f"{i}.`Attempt`").alias("task_attempt"),
            F.col(f"{i}.`Executor ID`").alias("executor_id"), F.col(f"{i}.`Host`").alias("host"),
            F.col(f"{i}.`Launch Time`").alias("launch_ms"),
            F.col(f"{i}.`Finish Time`").alias("finish_ms"),
            failed.alias("failed_flag"), killed.alias("killed_flag"),
            (reason == "Success").alias("is_success"),
            (failed & ~killed).alias("is_failed"),
            killed.alias("is_killed"),
            F.col(f"{m}.`Executor Run Time`").alias("run_time_raw"),
            z(f"{m}.`Executor Run Time`").alias("run_time"),
            z(f"{m}.`Executor CPU Time`").alias("cpu_time"),
            z(f"{m}.`JVM GC Time`").alias("gc_time"),
            z(f"{m}.`Result Size`").alias("result_size"),
            z(f"{m}.`Peak Execution Memory`").alias("peak_memory"),
            z(f"{m}.`Memory Bytes Spilled`").alias("memory_spilled"),
            z(f"{m}.`Disk Bytes Spilled`").alias("disk_spilled"),
            z(f"{m}.`Input Metrics`.`Bytes Read`").alias("input_bytes"),
            z(f"{m}.`Input Metrics`.`Records Read`").alias("input_records"),
            (z(f"{m}.`Shuffle Read Metrics`.`Remote Bytes Read`")
             + z(f"{m}.`Shuffle Read Metrics`.`Local Bytes Read`")).alias("shuffle_read_bytes"),
            z(f"{m}.`Shuffle Read Metrics`.`Total Records Read`").alias("shuffle_read_records"),
            z(f"{m}.`Shuffle Write Metrics`.`Shuffle Bytes Written`").alias("shuffle_write_bytes"),
            z(f"{m}.`Shuffle Write Metrics`.`Shuffle Records Written`").alias("shuffle_write_records"),
        )

    def executors_raw(self) -> DataFrame:
        f = self.family("executor")
        return f.select(
            *KEYS, "event",
            F.coalesce(F.col("e.`Executor ID`"), F.col("e.`Block Manager ID`.`Executor ID`"),
                       F.col("e.`executorId`")).alias("executor_id"),
            _ms(F.coalesce(F.col("e.`Timestamp`"), F.col("e.`time`"))).alias("ts"),
            F.coalesce(F.col("e.`Executor Info`.`Host`"),
                       F.col("e.`Block Manager ID`.`Host`")).alias("host"),
            F.col("e.`Executor Info`.`Total Cores`").alias("total_cores"),
            F.col("e.`Removed Reason`").alias("remove_reason"),
            F.col("e.`Maximum Memory`").alias("max_memory"),
            F.col("e.`processId`").alias("process_id"),
            F.col("e.`info`.`hostPort`").alias("host_port"),
            F.col("e.`info`.`cores`").alias("cores"),
        )

    def blocks_raw(self) -> DataFrame:
        f = self.family("block")
        b = "e.`Block Updated Info`"
        return f.select(*KEYS, "event",
                        F.col(f"{b}.`Block Manager ID`.`Executor ID`").alias("executor_id"),
                        F.col(f"{b}.`Block Manager ID`.`Host`").alias("host"),
                        F.col(f"{b}.`Block ID`").alias("block_id"),
                        F.col(f"{b}.`Memory Size`").alias("memory_size"),
                        F.col(f"{b}.`Disk Size`").alias("disk_size"),
                        F.col("e.`RDD ID`").alias("unpersisted_rdd"))

    def environment_raw(self) -> DataFrame:
        f = self.family("environment")
        return f.select(*KEYS, F.col("e.`JVM Information`").alias("jvm"),
                        F.col("e.`Spark Properties`").alias("spark"),
                        F.col("e.`Hadoop Properties`").alias("hadoop"),
                        F.col("e.`System Properties`").alias("system"),
                        F.col("e.`Metrics Properties`").alias("metrics"),
                        F.col("e.`Classpath Entries`").alias("classpath"))

    def executions_raw(self) -> DataFrame:
        f = self.family("execution")
        return f.select(*KEYS, "event", F.col("e.executionId").alias("execution_id"),
                        F.col("e.description").alias("description"),
                        _ms(F.col("e.time")).alias("ts"),
                        F.col("e.errorMessage").alias("error_message"))

    def plans_raw(self) -> DataFrame:
        f = self.family("plan_text")
        return f.select(*KEYS, "event", F.col("e.executionId").alias("execution_id"),
                        F.col("e.description").alias("description"),
                        F.col("e.physicalPlanDescription").alias("plan"))

    def sql_raw(self) -> DataFrame:
        f = self.family("sql")
        return f.select(*KEYS, "event", F.col("e.executionId").alias("execution_id"),
                        F.col("e.sparkPlanInfo").alias("plan_json"),
                        F.col("e.accumUpdates").alias("accum_updates"))

    def accumulator_updates(self) -> DataFrame:
        """The accumulables of every ended task."""
        f = self.family("accumulator")
        return f.select(*KEYS, F.explode(f"e.`{UPDATES}`").alias("a")).select(
            *KEYS, F.col("a.ID").alias("accumulator_id"), F.col("a.Update").alias("update"))

    def attempt_ends(self) -> DataFrame:
        """(app_id, attempt_id, ended): whether the attempt logged an ApplicationEnd."""
        a = self.applications()
        return a.groupBy("app_id", "attempt_id").agg(
            F.max((F.col("event") == "SparkListenerApplicationEnd").cast("int"))
            .cast("boolean").alias("ended"))
