"""Timelines, failures, utilization and changed settings in plain Python, to check the Spark jobs."""

from __future__ import annotations

from collections import defaultdict

from tests.history_bruteforce import SECRET, tasks, ts

HOUR = 3_600_000


def _last(events, key):
    return {key(e): e for e in events}


def application_timeline(log, app_id):
    def of(*names):
        return [e for e in log.of(*names) if e["app"] == app_id]

    rows, jobs = [], defaultdict(list)

    def add(kind, starts, ends, item, start, end, failed):
        found = {(e["att"], item(e["obj"])): e["obj"] for e in of(*ends)}
        for (att, name), s in {(e["att"], item(e["obj"])): e["obj"] for e in of(*starts)}.items():
            e = found.get((att, name))
            outcome = "running" if e is None else "failed" if failed(e) else "ended"
            rows.append((app_id, att, kind, str(name), ts(start(s)), None if e is None else ts(end(e)), outcome))
            if kind == "job":
                jobs[att].append((start(s), float("inf") if e is None else end(e)))

    add("sql", ["SparkListenerSQLExecutionStart"], ["SparkListenerSQLExecutionEnd"], lambda o: o["executionId"],
        lambda o: o["time"], lambda o: o["time"], lambda o: bool(o.get("errorMessage")))
    add("job", ["SparkListenerJobStart"], ["SparkListenerJobEnd"], lambda o: o["Job ID"],
        lambda o: o["Submission Time"], lambda o: o["Completion Time"], lambda o: o["Job Result"]["Result"] == "JobFailed")
    add("stage", ["SparkListenerStageSubmitted"], ["SparkListenerStageCompleted"],
        lambda o: f"{o['Stage Info']['Stage ID']}.{o['Stage Info']['Stage Attempt ID']}",
        lambda o: o["Stage Info"].get("Submission Time"), lambda o: o["Stage Info"].get("Completion Time"),
        lambda o: o["Stage Info"].get("Failure Reason") is not None)
    add("executor", ["SparkListenerExecutorAdded"], ["SparkListenerExecutorRemoved"], lambda o: o["Executor ID"],
        lambda o: o["Timestamp"], lambda o: o["Timestamp"], lambda o: False)
    for att, spans in jobs.items():
        busy, n = None, 0
        for start, end in sorted(spans):
            if busy is not None and start > busy:
                n += 1
                rows.append((app_id, att, "idle", str(n), ts(busy), ts(start), "ended"))
            busy = end if busy is None else max(busy, end)
    return rows


def job_failure_diagnosis(log):
    starts = _last(log.of("SparkListenerJobStart"), lambda e: (e["app"], e["att"], e["obj"]["Job ID"]))
    rows = []
    for e in log.of("SparkListenerJobEnd"):
        o = e["obj"]
        if o["Job Result"]["Result"] != "JobFailed":
            continue
        k = (e["app"], e["att"])
        ids = set((starts.get((*k, o["Job ID"])) or {"obj": {}})["obj"].get("Stage IDs") or [])
        tried = [s["obj"]["Stage Info"] for s in log.of("SparkListenerStageCompleted") if (s["app"], s["att"]) == k]
        tried = [s for s in tried if s.get("Failure Reason") is not None and s["Stage ID"] in ids
                 and s["Completion Time"] <= o["Completion Time"]]
        s = max(tried, key=lambda s: (s["Completion Time"], s["Stage ID"], s["Stage Attempt ID"]), default=None)
        found = [None] * 8
        if s:
            by_index = defaultdict(list)
            for t in tasks(log):
                if (t["app"], t["att"], t["stage"], t["sat"]) == (*k, s["Stage ID"], s["Stage Attempt ID"]) and t["failed"]:
                    by_index[t["index"]].append(t)
            found[:3] = s["Stage ID"], s["Stage Attempt ID"], s["Failure Reason"]
            if by_index:
                index = min(by_index, key=lambda i: (-len(by_index[i]), i))
                own = by_index[index]
                last = max(own, key=lambda t: (t["finish"], t["id"]))
                found[3:] = index, len(own), len({t["exec"] for t in own}), last["reason"], last["cls"]
        message = (o["Job Result"].get("Exception") or {}).get("Message")
        rows.append((*k, o["Job ID"], ts(o["Completion Time"]), message, *found))
    return rows


def executor_utilization_hourly(log):
    born, died, cores, ends, last = {}, {}, {}, {}, defaultdict(int)
    for e in log.events:
        k, o = (e["app"], e["att"]), e["obj"]
        if e["event"] == "SparkListenerExecutorAdded":
            x = (*k, o["Executor ID"])
            born[x] = min(born.get(x, o["Timestamp"]), o["Timestamp"])
            cores[x] = o["Executor Info"]["Total Cores"]
        elif e["event"] == "SparkListenerExecutorRemoved":
            x = (*k, o["Executor ID"])
            died[x] = max(died.get(x, 0), o["Timestamp"])
        elif e["event"] == "SparkListenerApplicationEnd":
            ends[k] = o["Timestamp"]
    own = defaultdict(list)
    for t in tasks(log):
        own[t["app"], t["att"], t["exec"]].append((t["launch"], t["finish"]))
        last[t["app"], t["att"]] = max(last[t["app"], t["att"]], t["finish"])
    rows = []
    for x, start in born.items():
        end = died.get(x) or ends.get(x[:2]) or last.get(x[:2])
        if x[2] == "driver" or end is None:
            continue
        for hour in range(start // HOUR * HOUR, end, HOUR):
            a, b = max(start, hour), min(end, hour + HOUR)
            if b > a:
                busy = sum(max(min(f, b) - max(launch, a), 0) for launch, f in own[x])
                room = (b - a) * cores[x]
                rows.append((*x, ts(hour), cores[x], room, busy, busy / room if room else None))
    return rows


def environment_changes(log):
    starts = _last(log.of("SparkListenerApplicationStart"), lambda e: (e["app"], e["att"]))
    settings = _last(log.of("SparkListenerEnvironmentUpdate"), lambda e: (e["app"], e["att"]))
    by_name = defaultdict(list)
    for k, e in starts.items():
        if k in settings:
            by_name[e["obj"]["App Name"]].append((e["obj"]["Timestamp"], k[0], k[1] or "", k))
    rows = []

    def shown(key, value):
        return "*********(redacted)" if value is not None and (SECRET.search(key) or SECRET.search(value)) else value

    for name, runs in by_name.items():
        runs = [r[-1] for r in sorted(runs)]
        for before, own in zip(runs, runs[1:]):
            old, new = (settings[k]["obj"].get("Spark Properties") or {} for k in (before, own))
            for key in old.keys() | new.keys():
                if old.get(key) != new.get(key) or (key in old) != (key in new):
                    rows.append((name, *own, *before, key, shown(key, old.get(key)), shown(key, new.get(key))))
    return rows


def history_sql_plans(log):
    starts = _last(log.of("SparkListenerSQLExecutionStart"), lambda e: (e["app"], e["att"], e["obj"]["executionId"]))
    updates = defaultdict(list)
    for e in log.of("SparkListenerSQLAdaptiveExecutionUpdate"):
        updates[e["app"], e["att"], e["obj"]["executionId"]].append(e["obj"]["physicalPlanDescription"])
    rows = []
    for k, e in starts.items():
        position = sum(o[:2] == k[:2] and o[2] < k[2] for o in starts)
        plan = updates[k][-1] if updates[k] else e["obj"]["physicalPlanDescription"]
        rows.append((*k, position, e["obj"]["description"], plan, len(updates[k])))
    return rows


def _started(log):
    return _last(log.of("SparkListenerJobStart"), lambda e: (e["app"], e["att"], e["obj"]["Job ID"]))


def job_time_breakdown(log):
    ends = _last(log.of("SparkListenerJobEnd"), lambda e: (e["app"], e["att"], e["obj"]["Job ID"]))
    by_stage = defaultdict(list)
    for t in tasks(log):
        by_stage[t["app"], t["att"], t["stage"]].append((t["launch"], t["finish"]))
    rows = []
    for k, e in _started(log).items():
        if k not in ends:
            continue
        start, end = e["obj"]["Submission Time"], ends[k]["obj"]["Completion Time"]

        def levels(stages):
            """Milliseconds for which one task, and several tasks, of the stages ran."""
            spans = [(max(a, start), min(b, end)) for s in stages for a, b in by_stage[(*k[:2], s)] if min(b, end) > max(a, start)]
            steps = sorted([(a, 1) for a, _ in spans] + [(b, -1) for _, b in spans])
            found, running = [0, 0], 0
            for (t, step), (until, _) in zip(steps, steps[1:]):
                running += step
                if running:
                    found[running > 1] += until - t
            return found

        stages = set(e["obj"]["Stage IDs"])
        lone, parallel = levels(stages)
        busy = {s: sum(levels([s])) for s in stages}
        slowest = min((s for s in stages if busy[s]), key=lambda s: (-busy[s], s), default=None)
        rows.append((*k, end - start, end - start - lone - parallel, lone, parallel, slowest, busy.get(slowest)))
    return rows


def sql_execution_costs(log):
    described = {k: e["obj"].get("description") for k, e in _last(
        log.of("SparkListenerSQLExecutionStart"), lambda e: (e["app"], e["att"], e["obj"]["executionId"])).items()}
    sums, owner = {k: [0] * 8 for k in described}, {}
    for k, e in sorted(_started(log).items(), key=lambda item: item[0][2]):
        named = (e["obj"].get("Properties") or {}).get("spark.sql.execution.id")
        execution = (*k[:2], None if named is None else int(named))
        if named is not None:
            sums.setdefault(execution, [0] * 8)
        for stage in e["obj"]["Stage IDs"]:
            owner.setdefault((*k[:2], stage), execution)
    for t in tasks(log):
        k = (t["app"], t["att"])
        took = t["finish"] - t["launch"]
        own = (1, took, 0 if t["ok"] else took, t["cpu"], t["ib"], t["srb"], t["swb"], t["ds"])
        into = owner.get((*k, t["stage"]), (*k, None))
        sums[into] = [a + b for a, b in zip(sums.get(into, [0] * 8), own)]
    return [(*k, described.get(k), *v) for k, v in sums.items()]
