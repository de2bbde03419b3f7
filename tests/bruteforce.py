"""Brute-force pandas versions of the jobs, written straight from their
definitions with Python loops and dictionaries; the tests compare the Spark
jobs with them on the sample tables."""
import json, re, hashlib, datetime as dt
import numpy as np, pandas as pd

MIN = pd.Timedelta(minutes=1)

def load(d, name):
    return pd.read_parquet(f"{d}/{name}.parquet")

def classify(v):
    try:
        o = json.loads(v, parse_constant=lambda x: (_ for _ in ()).throw(ValueError()))
    except Exception:
        return None, None, "not_json"
    if not isinstance(o, dict): return None, None, "not_json"
    m = o.get("monitor_id")
    if not isinstance(m, str) or m == "": return None, None, "missing_monitor_id"
    s = o.get("speed")
    if s is None: return m, None, "missing_speed"
    if isinstance(s, bool): return m, None, "bad_speed"
    if isinstance(s, str):
        if re.fullmatch(r"[0-9]{1,10}", s) and int(s) <= 2147483647: return m, int(s), None
        return m, None, "bad_speed"
    if isinstance(s, int) and 0 <= s <= 2147483647: return m, s, None
    return m, None, "bad_speed"

def records(d):
    raw = load(d, "speed_messages").drop_duplicates(["topic_partition", "msg_offset"]).copy()
    c = [classify(v) for v in raw.value]
    raw["monitor_id"] = [x[0] for x in c]; raw["speed"] = [x[1] for x in c]; raw["reason"] = [x[2] for x in c]
    raw["ts"] = raw.ts.dt.tz_convert(None)
    return raw

def valid(d):
    r = records(d); return r[r.reason.isna()].copy()

def live(d):
    v = valid(d); v["bucket"] = v.ts.dt.floor("min")
    g = v.groupby(["monitor_id", "bucket"]).agg(speed_sum=("speed", "sum"), vehicle_count=("speed", "size")).reset_index()
    g["day"] = g.bucket.dt.date
    return g

def legacy_parse(d):
    L = load(d, "legacy_totals").copy(); L["snapshot_at"] = L.snapshot_at.dt.tz_convert(None)
    out = []
    for k, f, v, s in zip(L.key, L.field, L.value, L.snapshot_at):
        reason = None; mid = bucket = ss = cc = None
        mk = re.fullmatch(r"([0-9]{8})_(.+)", k, flags=re.S)
        day = None
        if mk:
            try: day = dt.datetime.strptime(mk.group(1), "%Y%m%d")
            except ValueError: day = None
        if day is None: reason = "bad_key"
        elif not (re.fullmatch(r"[0-9]{4}", f) and int(f[:2]) < 24 and int(f[2:]) < 60): reason = "bad_field"
        elif not re.fullmatch(r"[0-9]+_[0-9]+", v): reason = "bad_value"
        else:
            mid = mk.group(2); bucket = day + dt.timedelta(hours=int(f[:2]), minutes=int(f[2:]))
            ss, cc = map(int, v.split("_"))
        out.append((k, f, v, s, reason, mid, bucket, ss, cc))
    return pd.DataFrame(out, columns=["key", "field", "value", "snapshot_at", "reason", "monitor_id", "bucket", "speed_sum", "vehicle_count"])

def legacy_import(d):
    p = legacy_parse(d); p = p[p.reason.isna()]
    p = p.sort_values("snapshot_at").groupby(["monitor_id", "bucket"]).tail(1)
    p = p[p.vehicle_count != 0].copy(); p["day"] = pd.to_datetime(p.bucket).dt.date
    return p[["monitor_id", "bucket", "speed_sum", "vehicle_count", "day"]].reset_index(drop=True)

def merged(d):
    a = legacy_import(d).assign(source="legacy"); b = live(d).assign(source="live")
    a["bucket"] = pd.to_datetime(a.bucket)
    m = pd.concat([a, b]).drop_duplicates(["monitor_id", "bucket"], keep="last")
    return m.reset_index(drop=True)

def relations(d):
    return load(d, "monitor_relations").drop_duplicates()

def features_for(anchors, totals, rel, fill):
    means = {(m, b): s / c for m, b, s, c in zip(totals.monitor_id, totals.bucket, totals.speed_sum, totals.vehicle_count)}
    lists = {}
    for t, p, m in zip(rel.target_id, rel.position, rel.monitor_id): lists.setdefault(t, {})[p] = m
    out = []
    for t, b in anchors:
        L = lists.get(t, {}); N = len(L)
        vec = []
        for k in (3, 2, 1):
            for p in range(N):
                vec.append(means.get((L[p], b - k * MIN), fill))
        out.append(vec)
    return out

def labels(d, totals=None):
    totals = merged(d) if totals is None else totals
    tg = set(relations(d).target_id)
    x = totals[totals.monitor_id.isin(tg)].copy()
    x["mean_speed"] = x.speed_sum / x.vehicle_count
    x["label"] = np.minimum(np.floor(x.mean_speed / 10), 6).astype(int)
    return x.rename(columns={"monitor_id": "target_id"})[["target_id", "bucket", "mean_speed", "label"]]

def samples(d, as_of=None, lookback=60):
    tot = merged(d); lab = labels(d, tot)
    if as_of is not None:
        hi = pd.Timestamp(as_of); lo = hi - (lookback - 3) * MIN
        lab = lab[(lab.bucket >= lo) & (lab.bucket <= hi)]
    lab = lab.copy()
    lab["features"] = features_for(list(zip(lab.target_id, lab.bucket)), tot, relations(d), -1.0)
    return lab[["target_id", "bucket", "features", "label"]]

def is_train(t, b):
    h = hashlib.md5(f"11|{t}|{int(pd.Timestamp(b).tz_localize('UTC').timestamp())}".encode()).hexdigest()
    return int(h[:8], 16) % 100 < 70

def current(d):
    mv = load(d, "model_versions").copy(); mv["trained_at"] = mv.trained_at.dt.tz_convert(None)
    mv = mv.sort_values(["trained_at", "version"]).groupby("target_id").tail(1)
    return mv

def usable(d):
    cur = current(d); rel = relations(d)
    N = rel.groupby("target_id").position.nunique().to_dict()
    ok = []
    for t, w, b in zip(cur.target_id, cur.weights, cur.intercepts):
        n = N.get(t, 0) * 3
        good = len(w) == 7 and all(len(r) == n for r in w) and (b is None or len(b) == 7)
        ok.append(good)
    return cur[np.array(ok, dtype=bool)]

def predict(w, b, x):
    W = np.array([list(r) for r in w]); m = W @ np.array(x)
    if b is not None: m = m + np.array(b)
    return int(np.argmax(m))

def parse_minute(t):
    if t is None: return None
    s = t.strip()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", s): return None
    try: return pd.Timestamp(dt.datetime.strptime(s, "%Y-%m-%d %H:%M"))
    except ValueError: return None

def parse_requests(d):
    R = load(d, "forecast_requests").copy(); R["submitted_at"] = R.submitted_at.dt.tz_convert(None)
    tg = sorted(set(relations(d).target_id)); out = []
    for rid, sub, t, mt in zip(R.request_id, R.submitted_at, R.target_id, R.minute_text):
        b = parse_minute(mt)
        if b is None: out.append((rid, sub, t, None, "bad_request"))
        elif t is None or (isinstance(t, float)):
            for g in tg: out.append((rid, sub, g, b, "ok"))
        elif t in tg: out.append((rid, sub, t, b, "ok"))
        else: out.append((rid, sub, t, b, "unknown_target"))
    return pd.DataFrame(out, columns=["request_id", "submitted_at", "target_id", "bucket", "status"])

def forecast(d):
    req = parse_requests(d); tot = merged(d); rel = relations(d)
    cur = current(d).set_index("target_id"); us = set(usable(d).target_id)
    ok = req[req.status == "ok"]
    feats = features_for(list(zip(ok.target_id, ok.bucket)), tot, rel, 60.0)
    fmap = {(t, b): f for (t, b), f in zip(zip(ok.target_id, ok.bucket), feats)}
    rows = []
    for rid, sub, t, b, st in req.itertuples(index=False):
        if st != "ok": rows.append((rid, sub, t, b, None, None, None, st)); continue
        if t not in cur.index: rows.append((rid, sub, t, b, None, None, None, "no_model")); continue
        if t not in us: rows.append((rid, sub, t, b, None, None, None, "bad_model")); continue
        m = cur.loc[t]; c = predict(m.weights, m.intercepts, fmap[(t, b)])
        rows.append((rid, sub, t, b, c, c > 3, m.version, "ok"))
    return pd.DataFrame(rows, columns=["request_id", "submitted_at", "target_id", "bucket", "predicted_class", "is_clear", "version", "status"])

def classes(d):
    t = live(d).copy(); t["mean_speed"] = t.speed_sum / t.vehicle_count
    t["speed_class"] = np.minimum(np.floor(t.mean_speed / 10), 6).astype(int); t["is_clear"] = t.speed_class > 3
    return t

def episodes(d):
    c = classes(d); c = c[~c.is_clear].sort_values(["monitor_id", "bucket"])
    out = []
    for m, g in c.groupby("monitor_id"):
        run = []
        for r in g.itertuples():
            if run and r.bucket - run[-1].bucket == MIN: run.append(r)
            else:
                if run: out.append(run)
                run = [r]
        if run: out.append(run)
    return pd.DataFrame([(r[0].monitor_id, r[0].bucket, r[-1].bucket, len(r), min(x.speed_class for x in r), sum(x.vehicle_count for x in r)) for r in out],
                        columns=["monitor_id", "start_bucket", "end_bucket", "minutes", "min_class", "readings"])

def clusters(d):
    c = classes(d); c = c[~c.is_clear]; rel = relations(d)
    adj = {}
    for t, m in zip(rel.target_id, rel.monitor_id):
        if t != m: adj.setdefault(t, set()).add(m); adj.setdefault(m, set()).add(t)
    out = []
    for b, g in c.groupby("bucket"):
        nodes = set(g.monitor_id); seen = set()
        for n in sorted(nodes):
            if n in seen: continue
            comp = {n}; stack = [n]
            while stack:
                x = stack.pop()
                for y in adj.get(x, ()):
                    if y in nodes and y not in comp: comp.add(y); stack.append(y)
            seen |= comp; cid = min(comp)
            for x in comp: out.append((b, x, cid, len(comp)))
    return pd.DataFrame(out, columns=["bucket", "monitor_id", "cluster_id", "cluster_size"])

def transitions(d):
    c = classes(d); nxt = c.assign(bucket=c.bucket - MIN)[["monitor_id", "bucket", "speed_class"]].rename(columns={"speed_class": "to_class"})
    j = c.rename(columns={"speed_class": "from_class"}).merge(nxt, on=["monitor_id", "bucket"])
    return j.groupby(["monitor_id", "from_class", "to_class"]).size().rename("n").reset_index()

def coverage(d):
    t = live(d).sort_values(["monitor_id", "bucket"]); out = []
    for (m, day), g in t.groupby(["monitor_id", "day"]):
        b = list(g.bucket); gaps = [int((y - x) / MIN) - 1 for x, y in zip(b, b[1:])]
        out.append((m, day, len(b), len(b) / 1440, b[0], b[-1], max(gaps) if gaps else 0))
    return pd.DataFrame(out, columns=["monitor_id", "day", "minutes", "coverage", "first_bucket", "last_bucket", "longest_gap_min"])

def late(d):
    r = records(d).sort_values(["topic_partition", "msg_offset"]); r["prev"] = r.groupby("topic_partition").ts.transform(lambda s: s.cummax().shift(1))
    v = r[r.reason.isna()].copy(); v["gap"] = (v.prev - v.ts).dt.total_seconds(); v["day"] = v.ts.dt.date
    v["is_late"] = v.gap > 60
    g = v.groupby(["monitor_id", "day"]).agg(readings=("ts", "size"), late=("is_late", "sum")).reset_index()
    mx = v[v.is_late].groupby(["monitor_id", "day"]).gap.max().rename("max_lateness_s").reset_index()
    return g.merge(mx, on=["monitor_id", "day"], how="left")

def resends(d):
    raw = load(d, "speed_messages").drop_duplicates(["topic_partition", "msg_offset"]).copy(); raw["ts"] = raw.ts.dt.tz_convert(None)
    raw = raw.sort_values(["topic_partition", "msg_offset"])
    g = raw.groupby(["ts", "value"]).agg(records=("msg_offset", "size"), first_partition=("topic_partition", "first"), first_offset=("msg_offset", "first")).reset_index()
    return g[g.records > 1]

def key_audit(d):
    p = legacy_parse(d); rd = p[p.reason.isna()]
    newest = rd.groupby(["monitor_id", "bucket"]).snapshot_at.max().rename("newest").reset_index()
    p = p.merge(newest, on=["monitor_id", "bucket"], how="left")
    def st(r):
        if r.reason is not None and isinstance(r.reason, str): return r.reason
        if r.vehicle_count == 0: return "empty"
        if r.snapshot_at < r.newest: return "superseded"
        return "kept"
    p["status"] = [st(r) for r in p.itertuples()]; p["snapshot_day"] = p.snapshot_at.dt.date
    return p.groupby(["snapshot_day", "status"]).size().rename("n").reset_index()

def revisions(d):
    p = legacy_parse(d); p = p[p.reason.isna()].drop_duplicates()
    out = []
    for (m, b), g in p.groupby(["monitor_id", "bucket"]):
        if g[["speed_sum", "vehicle_count"]].drop_duplicates().shape[0] < 2: continue
        g = g.sort_values("snapshot_at")
        out.append((m, b, g.snapshot_at.nunique(), g.value.iloc[0], g.value.iloc[-1], g.snapshot_at.iloc[-1]))
    return pd.DataFrame(out, columns=["monitor_id", "bucket", "versions", "first_value", "final_value", "final_snapshot"])

def daily_summary(d):
    c = classes(d); c["day"] = c.bucket.dt.date; out = []
    for (m, day), g in c.groupby(["monitor_id", "day"]):
        s = g.sort_values(["mean_speed", "bucket"]).iloc[0]
        out.append((m, day, g.vehicle_count.sum(), g.speed_sum.sum() / g.vehicle_count.sum(), int(g.is_clear.sum()), int((~g.is_clear).sum()), s.bucket))
    return pd.DataFrame(out, columns=["monitor_id", "day", "readings", "mean_speed", "clear_minutes", "congested_minutes", "slowest_bucket"])

def busiest(d):
    t = live(d); g = t.groupby(["day", "monitor_id"]).agg(vehicles=("vehicle_count", "sum"), s=("speed_sum", "sum")).reset_index()
    g["mean_speed"] = g.s / g.vehicles; g = g.sort_values(["day", "vehicles", "monitor_id"], ascending=[True, False, True])
    g["rank"] = g.groupby("day").cumcount() + 1
    return g[g["rank"] <= 10][["day", "rank", "monitor_id", "vehicles", "mean_speed"]]

def relations_audit(d):
    raw = load(d, "monitor_relations"); rel = raw.drop_duplicates(); rep = set(valid(d).monitor_id); out = []
    for t, g in rel.groupby("target_id"):
        e = len(g); pos = sorted(g.position)
        ok = pos == list(range(e))
        out.append((t, e, len(raw[raw.target_id == t]) - e, ok, t in set(g.monitor_id), len(set(g.monitor_id) - rep)))
    return pd.DataFrame(out, columns=["target_id", "entries", "copies", "positions_ok", "lists_self", "silent"])

def lag_corr(d):
    tot = merged(d); means = {(m, b): s / c for m, b, s, c in zip(tot.monitor_id, tot.bucket, tot.speed_sum, tot.vehicle_count)}
    rel = relations(d); out = []
    for t, p, m in rel.itertuples(index=False):
        xs, ys = [], []
        for (mm, b), y in means.items():
            if mm == t and (m, b - MIN) in means: xs.append(means[(m, b - MIN)]); ys.append(y)
        c = None
        if len(xs) >= 2 and np.var(xs) > 0 and np.var(ys) > 0: c = float(np.corrcoef(xs, ys)[0, 1])
        out.append((t, p, m, len(xs), c))
    return pd.DataFrame(out, columns=["target_id", "position", "monitor_id", "pairs", "correlation"])

def forecast_store(d):
    f = forecast(d); f = f[f.status.isin(["ok", "no_model"])].sort_values(["submitted_at", "request_id"])
    return f.groupby(["target_id", "bucket"]).tail(1)[["target_id", "bucket", "predicted_class", "is_clear", "version", "status", "request_id"]]

def reconcile(d):
    a = legacy_import(d).rename(columns={"speed_sum": "legacy_sum", "vehicle_count": "legacy_count"}); a["bucket"] = pd.to_datetime(a.bucket)
    b = live(d).rename(columns={"speed_sum": "live_sum", "vehicle_count": "live_count"})
    j = a.drop(columns="day").merge(b.drop(columns="day"), on=["monitor_id", "bucket"])
    cl = lambda s, c: np.minimum(np.floor(s / c / 10), 6)
    j["class_agrees"] = cl(j.legacy_sum, j.legacy_count) == cl(j.live_sum, j.live_count)
    return j

def decode(d):
    raw = load(d, "speed_messages").drop_duplicates(["topic_partition", "msg_offset"]); out = []
    num = re.compile(r'"speed"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)')
    for tp, off, v in zip(raw.topic_partition, raw.msg_offset, raw.value):
        try: o = json.loads(v, parse_constant=lambda x: (_ for _ in ()).throw(ValueError()))
        except Exception: o = None
        if not isinstance(o, dict): out.append((tp, off, False, None, None)); continue
        m = o.get("monitor_id"); m = m if isinstance(m, str) else None
        s = o.get("speed")
        if isinstance(s, str): st = s
        elif isinstance(s, (int, float)) and not isinstance(s, bool):
            st = num.findall(v)[-1]
        else: st = None
        out.append((tp, off, True, m, st))
    return pd.DataFrame(out, columns=["topic_partition", "msg_offset", "is_object", "monitor_id", "speed_text"])
