"""Brute-force job-history views in plain Python, used to check the Spark jobs.

Reads the landed lines with pyarrow, decodes every line with ``json`` and
computes each view with loops and dictionaries, straight from the rules the
Spark jobs implement.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

ROLLED = re.compile(r"/eventlog_v2_([^/]+)/events_([0-9]+)_[^/]*$")
SINGLE = re.compile(r"/([^/.]+)[^/]*$")
SECRET = re.compile(r"secret|password|token|access[.]key", re.I)


def ts(ms):
    if ms is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def parse_path(path):
    m = ROLLED.search(path)
    if m:
        ident, index = m.group(1), int(m.group(2))
    else:
        ident, index = SINGLE.search(path).group(1), 1
    y = re.match(r"^(application_[0-9]+_[0-9]+)(?:_(.+))?$", ident)
    m2 = y or re.match(r"^([^_]+)(?:_(.+))?$", ident)
    return m2.group(1), m2.group(2), index


class Log:
    def __init__(self, data_dir):
        t = pq.read_table(f"{data_dir}/event_log_lines.parquet").to_pylist()
        best = {}
        for r in t:
            k = (r["log_path"], r["line_no"])
            if k not in best or r["ingested_at"] > best[k]["ingested_at"]:
                best[k] = r
        self.lines = []
        self.events = []
        for (path, no), r in best.items():
            app, att, idx = parse_path(path)
            line = r["line"]
            obj = None
            try:
                o = json.loads(line)
                if isinstance(o, dict) and isinstance(o.get("Event"), str):
                    obj = o
            except (ValueError, TypeError):
                pass
            rec = {"app": app, "att": att, "path": path, "no": no, "idx": idx, "line": line,
                   "obj": obj}
            self.lines.append(rec)
            if obj is not None:
                rec["event"] = obj["Event"].rsplit(".", 1)[-1]
                self.events.append(rec)
        self.events.sort(key=lambda e: (e["app"], e["att"] or "", e["idx"], e["no"]))

    def of(self, *names):
        return [e for e in self.events if e["event"] in names]


def events_per_type(log):
    c = defaultdict(int)
    for e in log.events:
        c[(e["app"], e["att"], e["event"])] += 1
    return [k + (v,) for k, v in c.items()]


def attempts(log):
    out = {}
    for e in log.events:
        k = (e["app"], e["att"])
        a = out.setdefault(k, {"start": None, "name": None, "user": None, "end": None,
                               "exit": None, "version": None, "has_start": False})
        o = e["obj"]
        if e["event"] == "SparkListenerApplicationStart":
            a["has_start"] = True
            a["start"] = o.get("Timestamp") if a["start"] is None else min(a["start"], o.get("Timestamp"))
            a["name"], a["user"] = o.get("App Name"), o.get("User")
        elif e["event"] == "SparkListenerApplicationEnd":
            a["end"], a["exit"] = o.get("Timestamp"), o.get("ExitCode")
        elif e["event"] == "SparkListenerLogStart":
            a["version"] = o.get("Spark Version")
    return {k: v for k, v in out.items() if v["has_start"]}


def applications(log):
    by_app = defaultdict(list)
    for (app, att), a in attempts(log).items():
        by_app[app].append((att, a))
    rows = []
    for app, atts in by_app.items():
        latest = max(atts, key=lambda x: (x[1]["start"], x[0] or ""))[1]
        start = min(a["start"] for _, a in atts)
        end = latest["end"]
        rows.append((app, latest["name"], latest["user"], latest["version"], ts(start), ts(end),
                     None if end is None else end - start,
                     "completed" if end is not None else "running", len(atts)))
    return rows


def ended_attempts(log):
    return {(e["app"], e["att"]) for e in log.of("SparkListenerApplicationEnd")}


def jobs(log):
    ended = ended_attempts(log)
    ends = {(e["app"], e["att"], e["obj"]["Job ID"]): e["obj"] for e in log.of("SparkListenerJobEnd")}
    rows = []
    for e in log.of("SparkListenerJobStart"):
        o = e["obj"]
        k = (e["app"], e["att"], o["Job ID"])
        props = o.get("Properties") or {}
        infos = o.get("Stage Infos") or []
        name = props.get("spark.job.description") or (infos[-1]["Stage Name"] if infos else None)
        end = ends.get(k)
        res = (end or {}).get("Job Result", {}).get("Result")
        status = ("succeeded" if res == "JobSucceeded" else "failed" if res == "JobFailed"
                  else "unknown" if (e["app"], e["att"]) in ended else "running")
        sid = props.get("spark.sql.execution.id")
        rows.append(k + (name, ts(o.get("Submission Time")),
                         ts((end or {}).get("Completion Time")), status,
                         len(o.get("Stage IDs") or []),
                         sum(i.get("Number of Tasks") or 0 for i in infos),
                         int(sid) if sid is not None and str(sid).lstrip("-").isdigit() else None))
    return rows


def tasks(log):
    out = []
    for e in log.of("SparkListenerTaskEnd"):
        o = e["obj"]
        i = o.get("Task Info") or {}
        m = o.get("Task Metrics") or {}
        sr = m.get("Shuffle Read Metrics") or {}
        failed, killed = bool(i.get("Failed")), bool(i.get("Killed"))
        out.append({
            "app": e["app"], "att": e["att"], "stage": o.get("Stage ID"),
            "sat": o.get("Stage Attempt ID"), "reason": (o.get("Task End Reason") or {}).get("Reason"),
            "cls": (o.get("Task End Reason") or {}).get("Class Name"),
            "id": i.get("Task ID"), "index": i.get("Index"), "attempt": i.get("Attempt"),
            "exec": i.get("Executor ID"), "host": i.get("Host"),
            "launch": i.get("Launch Time"), "finish": i.get("Finish Time"),
            "failed": failed and not killed, "killed": killed, "failed_flag": failed,
            "ok": (o.get("Task End Reason") or {}).get("Reason") == "Success",
            "rt_raw": m.get("Executor Run Time"),
            "rt": m.get("Executor Run Time") or 0, "cpu": m.get("Executor CPU Time") or 0,
            "gc": m.get("JVM GC Time") or 0, "rs": m.get("Result Size") or 0,
            "peak": m.get("Peak Execution Memory") or 0,
            "ms": m.get("Memory Bytes Spilled") or 0, "ds": m.get("Disk Bytes Spilled") or 0,
            "ib": (m.get("Input Metrics") or {}).get("Bytes Read") or 0,
            "ir": (m.get("Input Metrics") or {}).get("Records Read") or 0,
            "srb": (sr.get("Remote Bytes Read") or 0) + (sr.get("Local Bytes Read") or 0),
            "srr": sr.get("Total Records Read") or 0,
            "swb": (m.get("Shuffle Write Metrics") or {}).get("Shuffle Bytes Written") or 0,
            "swr": (m.get("Shuffle Write Metrics") or {}).get("Shuffle Records Written") or 0,
            "acc": i.get("Accumulables") or [],
        })
    return out


def stage_attempts(log):
    g = defaultdict(list)
    for t in tasks(log):
        g[(t["app"], t["att"], t["stage"], t["sat"])].append(t)
    rows = []
    for k, ts_ in g.items():
        def s(f, group=ts_):
            return sum(t[f] for t in group)
        rows.append(k + (len(ts_), sum(t["ok"] for t in ts_), sum(t["failed"] for t in ts_),
                         sum(t["killed"] for t in ts_), s("rt"), s("cpu"), s("gc"), s("rs"),
                         s("ib"), s("ir"), s("srb"), s("srr"), s("swb"), s("swr"), s("ms"),
                         s("ds"), max(t["peak"] for t in ts_)))
    return rows


def task_quantiles(log, qs=(0.05, 0.25, 0.5, 0.75, 0.95)):
    g = defaultdict(list)
    for t in tasks(log):
        if t["ok"]:
            g[(t["app"], t["att"], t["stage"], t["sat"])].append(t)
    metrics = {"duration_ms": lambda t: t["finish"] - t["launch"],
               "executor_run_time_ms": lambda t: t["rt"], "executor_cpu_time_ns": lambda t: t["cpu"],
               "jvm_gc_time_ms": lambda t: t["gc"], "input_bytes": lambda t: t["ib"],
               "shuffle_read_bytes": lambda t: t["srb"], "shuffle_write_bytes": lambda t: t["swb"],
               "memory_spilled": lambda t: t["ms"]}
    rows = []
    for k, ts_ in g.items():
        for name, f in metrics.items():
            vals = sorted(f(t) for t in ts_)
            n = len(vals)
            for q in qs:
                idx = min(math.floor(round(q * n, 9)), n - 1)
                rows.append(k + (name, q, vals[idx]))
    return rows


def task_page(log, offset=0, length=20):
    g = defaultdict(list)
    for t in tasks(log):
        g[(t["app"], t["att"], t["stage"], t["sat"])].append(t)
    rows = []
    for k, ts_ in g.items():
        ts_.sort(key=lambda t: (-(t["rt_raw"] if t["rt_raw"] is not None else -10**18), t["id"]))
        for r, t in enumerate(ts_[offset:offset + length], start=offset + 1):
            status = "KILLED" if t["killed"] else "FAILED" if t["failed_flag"] else "SUCCESS"
            rows.append(k + (r, t["id"], t["index"], t["attempt"], t["exec"], t["host"],
                             ts(t["launch"]), ts(t["finish"]), status, t["rt_raw"]))
    return rows


def stage_skew(log, threshold=5.0):
    g = defaultdict(list)
    for t in tasks(log):
        if t["ok"]:
            g[(t["app"], t["att"], t["stage"], t["sat"])].append(t["rt"])
    per = {}
    for k, v in g.items():
        v.sort()
        n = len(v)
        med = v[min(n // 2, n - 1)]
        ratio = None if med == 0 else v[-1] / med
        per[k] = (n, med, v[-1], ratio)
    rows = []
    for e in log.of("SparkListenerJobStart"):
        o = e["obj"]
        cands = []
        for sid in set(o.get("Stage IDs") or []):
            for k, p in per.items():
                if k[:3] == (e["app"], e["att"], sid) and p[3] is not None and p[3] >= threshold:
                    cands.append((k, p))
        if cands:
            k, p = max(cands, key=lambda c: (c[1][3], -c[0][2], -c[0][3]))
            rows.append((e["app"], e["att"], o["Job ID"], k[2], k[3], p[0], p[1], p[2], p[3]))
    return rows


def last_environment(log):
    last = {}
    for e in log.of("SparkListenerEnvironmentUpdate"):
        last[(e["app"], e["att"])] = e["obj"]
    sections = [("jvm", "JVM Information"), ("spark", "Spark Properties"),
                ("hadoop", "Hadoop Properties"), ("system", "System Properties"),
                ("metrics", "Metrics Properties"), ("classpath", "Classpath Entries")]
    rows = []
    for k, o in last.items():
        for name, field in sections:
            for key, value in (o.get(field) or {}).items():
                rows.append(k + (name, key, value))
    return rows


def environment(log):
    out = []
    for app, att, sec, key, value in last_environment(log):
        secret = SECRET.search(key) or (value is not None and SECRET.search(str(value)))
        out.append((app, att, sec, key, "*********(redacted)" if secret else value))
    return out


def unredacted_secrets(log):
    return [(a, t, s, k, len(v)) for a, t, s, k, v in last_environment(log)
            if s in ("spark", "hadoop", "system") and SECRET.search(k) and v
            and "redacted" not in v]


def failed_task_reasons(log):
    g = defaultdict(list)
    for t in tasks(log):
        if t["reason"] != "Success":
            g[(t["app"], t["att"], t["reason"], t["cls"])].append((t["stage"], t["sat"]))
    return [k + (len(v), len(set(v))) for k, v in g.items()]


def concurrency_peak(log):
    g = defaultdict(list)
    for t in tasks(log):
        if t["launch"] is not None and t["finish"] is not None:
            g[(t["app"], t["att"])].append((t["launch"], t["finish"]))
    cores = defaultdict(lambda: None)
    for e in log.of("SparkListenerExecutorAdded"):
        k = (e["app"], e["att"])
        c = (e["obj"].get("Executor Info") or {}).get("Total Cores")
        if c is not None:
            cores[k] = (cores[k] or 0) + c
    rows = []
    for k, iv in g.items():
        points = defaultdict(int)
        for a, b in iv:
            points[a] += 1
            points[b] -= 1
        run, peak, at = 0, -1, None
        for p in sorted(points):
            run += points[p]
            if run > peak:
                peak, at = run, p
        rows.append(k + (peak, ts(at), cores[k]))
    return rows


def bad_lines(log):
    ended = ended_attempts(log)
    last_file = defaultdict(int)
    last_line = defaultdict(int)
    for r in log.lines:
        last_file[(r["app"], r["att"])] = max(last_file[(r["app"], r["att"])], r["idx"])
        last_line[r["path"]] = max(last_line[r["path"]], r["no"])
    rows = []
    for r in log.lines:
        if r["obj"] is None:
            tail = (r["idx"] == last_file[(r["app"], r["att"])] and r["no"] == last_line[r["path"]]
                    and (r["app"], r["att"]) not in ended)
            rows.append((r["path"], r["no"], r["line"], "cut_tail" if tail else "corrupt"))
    return rows


def executors(log):
    rec = {}
    for e in log.events:
        o = e["obj"]
        if e["event"] == "SparkListenerExecutorAdded":
            k = (e["app"], e["att"], o["Executor ID"])
            r = rec.setdefault(k, {})
            r["host"] = (o.get("Executor Info") or {}).get("Host")
            r["cores"] = (o.get("Executor Info") or {}).get("Total Cores")
            r["add"] = o.get("Timestamp")
        elif e["event"] == "SparkListenerBlockManagerAdded":
            bm = o.get("Block Manager ID") or {}
            k = (e["app"], e["att"], bm.get("Executor ID"))
            r = rec.setdefault(k, {})
            r["bm_host"], r["bm_ts"], r["mem"] = bm.get("Host"), o.get("Timestamp"), o.get("Maximum Memory")
    for e in log.of("SparkListenerExecutorRemoved"):
        k = (e["app"], e["att"], e["obj"]["Executor ID"])
        if k in rec:
            rec[k]["rm"], rec[k]["why"] = e["obj"].get("Timestamp"), e["obj"].get("Removed Reason")
    per = defaultdict(lambda: [0, 0, 0, 0, 0, 0, 0])
    for t in tasks(log):
        p = per[(t["app"], t["att"], t["exec"])]
        p[0] += t["ok"]
        p[1] += t["failed"]
        p[2] += t["finish"] - t["launch"]
        p[3] += t["gc"]
        p[4] += t["ib"]
        p[5] += t["srb"]
        p[6] += t["swb"]
    rows = []
    for k, r in rec.items():
        p = per[k]
        rows.append(k + (r.get("host") or r.get("bm_host"), r.get("cores"),
                         ts(r.get("add") if r.get("add") is not None else r.get("bm_ts")),
                         r.get("mem"), ts(r.get("rm")), r.get("why"), r.get("rm") is None,
                         *p))
    return rows


def held_blocks(log):
    state = {}
    last_upd = {}
    unp = {}
    for e in log.events:
        o = e["obj"]
        pos = (e["idx"], e["no"])
        if e["event"] == "SparkListenerBlockUpdated":
            b = o.get("Block Updated Info") or {}
            bid = b.get("Block ID") or ""
            m = re.match(r"^rdd_([0-9]+)_([0-9]+)$", bid)
            if not m:
                continue
            bm = b.get("Block Manager ID") or {}
            k = (e["app"], e["att"], bid, bm.get("Executor ID"))
            if k not in state or state[k][0] < pos:
                state[k] = (pos, bm.get("Host"), b.get("Memory Size") or 0, b.get("Disk Size") or 0,
                            int(m.group(1)), int(m.group(2)))
            rk = (e["app"], e["att"], int(m.group(1)))
            last_upd[rk] = max(last_upd.get(rk, pos), pos)
        elif e["event"] == "SparkListenerUnpersistRDD":
            rk = (e["app"], e["att"], o.get("RDD ID"))
            unp[rk] = max(unp.get(rk, pos), pos)
    out = []
    for k, (pos, host, mem, disk, rdd, part) in state.items():
        rk = (k[0], k[1], rdd)
        if rk in unp and unp[rk] > last_upd[rk]:
            continue
        if mem > 0 or disk > 0:
            out.append((k[0], k[1], rdd, k[3], host, part, mem, disk))
    return out


def cached_rdds(log):
    g = defaultdict(list)
    for app, att, rdd, ex, host, part, mem, disk in held_blocks(log):
        g[(app, att, rdd)].append((part, mem, disk))
    return [k + (len({p for p, _, _ in v}), sum(m for _, m, _ in v), sum(d for _, _, d in v))
            for k, v in g.items()]


def app_summary(log):
    g = {}
    for e in log.events:
        k = (e["app"], e["att"])
        s = g.setdefault(k, {"jobs": 0, "fj": 0, "sa": 0, "t": 0, "ft": 0, "rt": 0, "ex": set(),
                             "times": []})
        o = e["obj"]
        ev = e["event"]
        if ev == "SparkListenerJobStart":
            s["jobs"] += 1
        if ev == "SparkListenerJobEnd" and (o.get("Job Result") or {}).get("Result") == "JobFailed":
            s["fj"] += 1
        if ev == "SparkListenerStageSubmitted":
            s["sa"] += 1
        if ev == "SparkListenerTaskEnd":
            i = o.get("Task Info") or {}
            s["t"] += 1
            s["ft"] += bool(i.get("Failed")) and not bool(i.get("Killed"))
            s["rt"] += (o.get("Task Metrics") or {}).get("Executor Run Time") or 0
        if ev == "SparkListenerExecutorAdded":
            s["ex"].add(o.get("Executor ID"))
        cands = [o.get("Timestamp"), o.get("time"), o.get("Submission Time"), o.get("Completion Time"),
                 (o.get("Stage Info") or {}).get("Submission Time") if isinstance(o.get("Stage Info"), dict) else None,
                 (o.get("Stage Info") or {}).get("Completion Time") if isinstance(o.get("Stage Info"), dict) else None,
                 (o.get("Task Info") or {}).get("Launch Time") if isinstance(o.get("Task Info"), dict) else None,
                 (o.get("Task Info") or {}).get("Finish Time") if isinstance(o.get("Task Info"), dict) else None]
        s["times"] += [c for c in cands if isinstance(c, int) and not isinstance(c, bool) and c > 0]
    return [k + (s["jobs"], s["fj"], s["sa"], s["t"], s["ft"], s["rt"], len(s["ex"]),
                 ts(min(s["times"])) if s["times"] else None,
                 ts(max(s["times"])) if s["times"] else None) for k, s in g.items()]


def _job_ends(log):
    return {(e["app"], e["att"], e["obj"]["Job ID"]): e["obj"] for e in log.of("SparkListenerJobEnd")}


def _stage_events(log):
    st = defaultdict(list)
    for e in log.of("SparkListenerStageSubmitted", "SparkListenerStageCompleted"):
        i = e["obj"].get("Stage Info") or {}
        st[(e["app"], e["att"], i.get("Stage ID"))].append((e["event"], i, (e["idx"], e["no"])))
    return st


def job_stages(log):
    ends = _job_ends(log)
    st = _stage_events(log)
    per_stage_tasks = defaultdict(lambda: [0, 0, 0])
    for t in tasks(log):
        p = per_stage_tasks[(t["app"], t["att"], t["stage"])]
        p[0] += t["ok"]
        p[1] += t["failed"]
        p[2] += t["killed"]
    rows = []
    for e in log.of("SparkListenerJobStart"):
        o = e["obj"]
        k = (e["app"], e["att"], o["Job ID"])
        ids = sorted(o.get("Stage IDs") or [])
        c = f = s = 0
        tt = [0, 0, 0]
        for sid in set(ids):
            evs = st.get((e["app"], e["att"], sid), [])
            comp = [i for ev, i, _ in evs if ev == "SparkListenerStageCompleted"]
            if any(i.get("Failure Reason") is None for i in comp):
                c += 1
            elif comp:
                f += 1
            elif not evs and k in ends:
                s += 1
            p = per_stage_tasks[(e["app"], e["att"], sid)]
            tt = [a + b for a, b in zip(tt, p)]
        rows.append(k + (ids, c, f, s, *tt))
    return rows


def stages(log):
    ends = _job_ends(log)
    st = _stage_events(log)
    agg = defaultdict(lambda: [0, 0, 0, 0, 0, 0, 0, 0])
    for t in tasks(log):
        a = agg[(t["app"], t["att"], t["stage"], t["sat"])]
        for j, v in enumerate((t["ok"], t["failed"], t["rt"], t["ib"], t["srb"], t["swb"], t["ms"], t["ds"])):
            a[j] += v
    rows = []
    by_attempt = defaultdict(list)
    for (app, att, sid), evs in st.items():
        for ev, i, pos in evs:
            by_attempt[(app, att, sid, i.get("Stage Attempt ID"))].append((ev, i, pos))
    for k, evs in by_attempt.items():
        evs.sort(key=lambda x: x[2])
        last = evs[-1][1]
        comp = [i for ev, i, _ in evs if ev == "SparkListenerStageCompleted"]
        fr = next((i.get("Failure Reason") for i in comp if i.get("Failure Reason") is not None), None)
        status = "failed" if fr is not None else "complete" if comp else "active"
        subs = [i.get("Submission Time") for _, i, _ in evs if i.get("Submission Time") is not None]
        cts = [i.get("Completion Time") for i in comp if i.get("Completion Time") is not None]
        rows.append(k + (last.get("Stage Name"), status, last.get("Number of Tasks"),
                         ts(min(subs)) if subs else None, ts(max(cts)) if cts else None, *agg[k]))
    declared = defaultdict(list)
    for e in log.of("SparkListenerJobStart"):
        o = e["obj"]
        for i in o.get("Stage Infos") or []:
            declared[(e["app"], e["att"], i.get("Stage ID"))].append(
                (i, (e["app"], e["att"], o["Job ID"]) in ends))
    for k, ds in declared.items():
        if k in st:
            continue
        status = "skipped" if all(end for _, end in ds) else "pending"
        names = [i.get("Stage Name") for i, _ in ds if i.get("Stage Name") is not None]
        ntasks = [i.get("Number of Tasks") for i, _ in ds if i.get("Number of Tasks") is not None]
        rows.append(k + (0, min(names) if names else None, status,
                         max(ntasks) if ntasks else None, None, None, *agg[k + (0,)]))
    return rows


def sql_executions(log):
    ends = {}
    for e in log.of("SparkListenerSQLExecutionEnd"):
        ends[(e["app"], e["att"], e["obj"].get("executionId"))] = e["obj"]
    job_end = _job_ends(log)
    jobs_of = defaultdict(lambda: ([], [], []))
    for e in log.of("SparkListenerJobStart"):
        o = e["obj"]
        sid = (o.get("Properties") or {}).get("spark.sql.execution.id")
        if sid is None or not str(sid).lstrip("-").isdigit():
            continue
        res = job_end.get((e["app"], e["att"], o["Job ID"]), {}).get("Job Result", {}).get("Result") \
            if (e["app"], e["att"], o["Job ID"]) in job_end else None
        j = jobs_of[(e["app"], e["att"], int(sid))]
        if res == "JobSucceeded":
            j[0].append(o["Job ID"])
        elif res == "JobFailed":
            j[1].append(o["Job ID"])
        elif (e["app"], e["att"], o["Job ID"]) not in job_end:
            j[2].append(o["Job ID"])
    rows = []
    for e in log.of("SparkListenerSQLExecutionStart"):
        o = e["obj"]
        k = (e["app"], e["att"], o.get("executionId"))
        end = ends.get(k)
        status = ("running" if end is None else "failed" if end.get("errorMessage") else "completed")
        j = jobs_of[k]
        rows.append(k + (o.get("description"), ts(o.get("time")), ts((end or {}).get("time")),
                         None if end is None else end.get("time") - o.get("time"), status,
                         sorted(j[0]), sorted(j[1]), sorted(j[2])))
    return rows


def executor_health(log):
    removed, excl = {}, {}
    for e in log.events:
        o = e["obj"]
        if e["event"] == "SparkListenerExecutorRemoved":
            removed[(e["app"], e["att"], o.get("Executor ID"))] = o.get("Removed Reason")
        elif e["event"] in ("SparkListenerExecutorExcluded", "SparkListenerExecutorUnexcluded"):
            excl[(e["app"], e["att"], o.get("executorId"))] = e["event"] == "SparkListenerExecutorExcluded"
    per = defaultdict(lambda: [0, 0])
    for t in tasks(log):
        p = per[(t["app"], t["att"], t["exec"])]
        p[0] += 1
        p[1] += t["failed"]
    keys = {k for k in removed if k[2] != "driver"} | {k for k, v in excl.items() if v and k[2] != "driver"}
    rows = []
    for k in keys:
        n, f = per[k]
        rows.append(k + (k in removed, removed.get(k), excl.get(k, False), n, f,
                         (f / n) if n else None))
    return rows


def spill_stages(log):
    st = _stage_events(log)
    names = {}
    for (app, att, sid), evs in st.items():
        for ev, i, pos in sorted(evs, key=lambda x: x[2]):
            names[(app, att, sid, i.get("Stage Attempt ID"))] = i.get("Stage Name")
    g = defaultdict(lambda: [0, 0, 0, 0])
    for t in tasks(log):
        a = g[(t["app"], t["att"], t["stage"], t["sat"])]
        a[0] += t["ms"]
        a[1] += t["ds"]
        a[2] += 1
        a[3] += (t["ms"] > 0 or t["ds"] > 0)
    return [k + (names.get(k), *v) for k, v in g.items() if v[0] > 0 or v[1] > 0]


def rdd_distribution(log):
    g = defaultdict(list)
    for app, att, rdd, ex, host, part, mem, disk in held_blocks(log):
        g[(app, att, rdd, ex)].append((host, mem, disk))
    return [k + (max(h for h, _, _ in v), len(v), sum(m for _, m, _ in v), sum(d for _, _, d in v))
            for k, v in g.items()]


def app_attempts(log):
    by_app = defaultdict(list)
    for (app, att), a in attempts(log).items():
        end = a["end"]
        by_app[app].append({"attempt_id": att, "start_time": ts(a["start"]), "end_time": ts(end),
                            "duration_ms": None if end is None else end - a["start"],
                            "spark_user": a["user"], "completed": end is not None,
                            "exit_code": a["exit"]})
    return [(app, sorted(v, key=_attempt_order)) for app, v in by_app.items()]


def _attempt_order(x):
    return (x["attempt_id"] is not None, x["attempt_id"] or "")
