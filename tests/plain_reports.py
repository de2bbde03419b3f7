"""More brute-force versions of the jobs; see ``bruteforce``."""
from fractions import Fraction

import numpy as np, pandas as pd

from tests import bruteforce as bf

MIN = pd.Timedelta(minutes=1)
SPAN = pd.date_range("2026-03-02 00:00", "2026-03-04 23:59", freq="min")


def speed_class(s, n):
    return np.minimum(np.floor(s / n / 10), 6).astype(int)


def repaired(d):
    r = bf.records(d).sort_values(["topic_partition", "msg_offset"])
    r["newest"] = r.groupby("topic_partition").ts.transform(lambda s: s.cummax().shift(1))
    v = r[r.reason.isna()].copy()
    v["late"], v["bucket"] = (v.newest - v.ts).dt.total_seconds() > 60, v.ts.dt.floor("min")
    out = []
    for (m, b), g in v.groupby(["monitor_id", "bucket"]):
        if g.late.any():
            old = g[~g.late]
            c = int(speed_class(old.speed.sum(), len(old))) if len(old) else None
            out.append((m, b, g.late.sum(), old.speed.sum(), len(old), g.speed.sum(), len(g), c, int(speed_class(g.speed.sum(), len(g)))))
    return pd.DataFrame(out, columns=["monitor_id", "bucket", "late", "old_sum", "old_count", "speed_sum", "vehicle_count", "old_class", "new_class"])


def rollups(d):
    t = bf.merged(d)
    t["congested_minutes"] = speed_class(t.speed_sum, t.vehicle_count) <= 3
    parts = []
    for grain, step in (("hour", "h"), ("day", "D")):
        t["start"] = t.bucket.dt.floor(step)
        g = t.groupby(["monitor_id", "start"]).agg(minutes=("bucket", "size"), speed_sum=("speed_sum", "sum"), vehicle_count=("vehicle_count", "sum"), congested_minutes=("congested_minutes", "sum"))
        parts.append(g.reset_index().assign(grain=grain))
    return pd.concat(parts)


def imputed(d):
    t = bf.merged(d); rel = bf.relations(d)
    means = {(m, b): s / c for m, b, s, c in zip(t.monitor_id, t.bucket, t.speed_sum, t.vehicle_count)}
    lab = bf.labels(d, t); out = []
    for g, b, label in zip(lab.target_id, lab.bucket, lab.label):
        ids = rel[rel.target_id == g].sort_values("position").monitor_id
        vector, carried = [], 0
        for k in (3, 2, 1):
            for m in ids:
                ages = [a for a in range(11) if (m, b - (k + a) * MIN) in means]
                vector.append(means[m, b - (k + ages[0]) * MIN] if ages else -1.0)
                carried += bool(ages and ages[0])
        out.append((g, b, vector, label, carried, vector.count(-1.0)))
    return pd.DataFrame(out, columns=["target_id", "bucket", "features", "label", "n_carried", "n_missing"])


def led_forecasts(d, leads):
    """{lead: {(target, minute): class}} for the minutes of the span and two before."""
    t = bf.merged(d); rel = bf.relations(d); models = bf.usable(d).set_index("target_id")
    means = {(m, b): s / c for m, b, s, c in zip(t.monitor_id, t.bucket, t.speed_sum, t.vehicle_count)}
    lists = {g: r.sort_values("position").monitor_id.tolist() for g, r in rel.groupby("target_id")}
    made = {}
    for lead in range(1, leads + 1):
        made[lead] = {}
        for g in lists.keys() & set(models.index):
            w = np.array([list(r) for r in models.loc[g].weights]); i = models.loc[g].intercepts
            for b in pd.date_range(SPAN[0] - (leads - lead) * MIN, SPAN[-1], freq="min"):
                x = [
                    means.get((m, b - k * MIN), 60.0) if k >= lead else 10.0 * c + 5 if (c := made[lead - k].get((m, b - k * MIN))) is not None else 60.0
                    for k in (3, 2, 1) for m in lists[g]
                ]
                made[lead][g, b] = int(np.argmax(w @ np.array(x) + (0 if i is None else np.array(i))))
    return made


def compared(d, made):
    lab = bf.labels(d)
    actual = {(g, b): c for g, b, c in zip(lab.target_id, lab.bucket, lab.label)}
    rows = [(g, b, c, actual[g, b]) for (g, b), c in made.items() if (g, b) in actual and b >= SPAN[0]]
    return pd.DataFrame(rows, columns=["target_id", "bucket", "predicted_class", "actual"]).sort_values(["target_id", "bucket"])


def hits(c, keys):
    c = c.assign(class_hits=c.predicted_class == c.actual, verdict_hits=(c.predicted_class > 3) == (c.actual > 3))
    g = c.groupby(keys).agg(n=("actual", "size"), class_hits=("class_hits", "sum"), verdict_hits=("verdict_hits", "sum")).reset_index()
    return g.assign(hit_rate=g.class_hits / g.n)


def lead_accuracy(d):
    made = led_forecasts(d, 3)
    return pd.concat([hits(compared(d, made[h]), ["target_id"]).assign(lead=h) for h in made])


def every_forecast(d):
    version = bf.usable(d).set_index("target_id").version
    rows = [(g, b, c, c > 3, version[g]) for (g, b), c in led_forecasts(d, 1)[1].items()]
    return pd.DataFrame(rows, columns=["target_id", "bucket", "predicted_class", "is_clear", "version"])


def backtest(d):
    c = compared(d, led_forecasts(d, 1)[1])
    return hits(c.assign(day=c.bucket.dt.date), ["target_id", "day"])


def waves(d):
    c = bf.classes(d); cells = set(zip(c[~c.is_clear].monitor_id, c[~c.is_clear].bucket))
    sites = bf.load(d, "monitor_sites"); at = dict(zip(sites.monitor_id, sites.position_m)); near = {}
    for _, g in sites.dropna(subset="position_m").groupby("corridor"):
        ids = g.sort_values(["position_m", "monitor_id"]).monitor_id.tolist()
        for a, b in zip(ids, ids[1:]):
            near.setdefault(a, []).append(b); near.setdefault(b, []).append(a)
    left, out = set(cells), []
    while left:
        wave, todo = [], [left.pop()]
        while todo:
            m, b = todo.pop(); wave.append((m, b))
            for x in [(m, b - MIN), (m, b + MIN), *[(o, b) for o in near.get(m, [])]]:
                if x in left:
                    left.remove(x); todo.append(x)
        w = pd.DataFrame(wave, columns=["m", "b"]); places = [at[m] for m in set(w.m) if at.get(m) == at.get(m) and at.get(m) is not None]
        out.append((w.b.min(), w[w.b == w.b.min()].m.min(), w.b.max(), w.m.nunique(), len(w), w.b.value_counts().max(), max(places) - min(places) if places else None))
    return pd.DataFrame(out, columns=["start_bucket", "origin_id", "end_bucket", "monitors", "cells", "peak_monitors", "reach_m"])


def scored(d):
    s = bf.samples(d); models = bf.usable(d).set_index("target_id"); s = s[s.target_id.isin(models.index)].copy()
    s["version"] = s.target_id.map(models.version)
    s["predicted_class"] = [bf.predict(models.loc[g].weights, models.loc[g].intercepts, x) for g, x in zip(s.target_id, s.features)]
    return s[["target_id", "bucket", "version", "label", "predicted_class"]]


def held_out(d):
    s = scored(d)
    return s[[not bf.is_train(g, b) for g, b in zip(s.target_id, s.bucket)]]


def evaluated(d):
    s = held_out(d); out = []
    for g, v in zip(bf.usable(d).target_id, bf.usable(d).version):
        x = s[s.target_id == g]; a = (x.label == x.predicted_class).mean() if len(x) else None
        out.append((g, v, len(x), a, a is not None and a > 0.7))
    return pd.DataFrame(out, columns=["target_id", "version", "n_test", "accuracy", "passes"])


def coverage(d):
    s = bf.samples(d); out = []
    for g, x in s.groupby("target_id"):
        f = x.features.tolist()
        out.append((g, len(f), sum(v.count(-1.0) for v in f) / sum(map(len, f)), sum(set(v) == {-1.0} for v in f)))
    return pd.DataFrame(out, columns=["target_id", "samples", "missing_share", "all_missing"])


def label_counts(d):
    s = bf.samples(d); s["t"] = [bf.is_train(g, b) for g, b in zip(s.target_id, s.bucket)]
    g = s.groupby(["target_id", "label"]).agg(n=("t", "size"), n_train=("t", "sum")).reset_index()
    return g.assign(n_test=g.n - g.n_train)


def freshness(d):
    cur = bf.current(d).set_index("target_id"); out = []
    for g in sorted(set(bf.relations(d).target_id)):
        has = g in cur.index; t = cur.loc[g].trained_at if has else None
        out.append((g, cur.loc[g].version if has else None, t, (pd.Timestamp("2026-03-05") - t) / pd.Timedelta(days=1) if has else None, has))
    return pd.DataFrame(out, columns=["target_id", "current_version", "trained_at", "age_days", "has_model"])


def versions_audit(d):
    mv = bf.load(d, "model_versions"); cur = bf.current(d).set_index("target_id"); ok = set(bf.usable(d).target_id); graph = set(bf.relations(d).target_id)
    out = [(g, mv[mv.target_id == g].version.nunique(), len(mv[mv.target_id == g]) - mv[mv.target_id == g].version.nunique(), cur.version.get(g), g in ok, g in graph) for g in graph | set(mv.target_id)]
    return pd.DataFrame(out, columns=["target_id", "versions", "copies", "current_version", "usable", "in_graph"])


def reject_counts(d, step=None):
    r = bf.records(d)
    if step:
        r = r[r.reason.notna()]
        return r.assign(window_start=r.ts.dt.floor(step)).groupby(["window_start", "reason"]).size().rename("n").reset_index()
    r["day"], r["reason"] = r.ts.dt.date, r.reason.fillna("valid")
    g = r.groupby(["day", "topic_partition", "reason"]).size().rename("n").reset_index()
    return g.assign(share=g.n / g.groupby(["day", "topic_partition"]).n.transform("sum"))


def unlisted(d):
    rel = bf.relations(d); v = bf.valid(d); v = v[~v.monitor_id.isin(set(rel.target_id) | set(rel.monitor_id))]
    return v.groupby("monitor_id").agg(readings=("ts", "size"), first_ts=("ts", "min"), last_ts=("ts", "max")).reset_index()


def profile(d):
    c = bf.classes(d); c["hour_of_day"], c["congested"] = c.bucket.dt.hour, ~c.is_clear
    g = c.groupby(["monitor_id", "hour_of_day"]).agg(minutes=("bucket", "size"), congested=("congested", "sum"), mean_speed=("mean_speed", "mean")).reset_index()
    return g.assign(share=g.congested / g.minutes)


def series(d):
    t = bf.merged(d); t["mean_speed"] = t.speed_sum / t.vehicle_count
    return bf.relations(d).merge(t, on="monitor_id")[["target_id", "position", "monitor_id", "bucket", "mean_speed"]]


def day_totals(d):
    t = bf.merged(d)
    return t[t.day.astype(str).isin(["2026-03-02", "2026-03-03"]) & t.monitor_id.isin(["0003", "0004", "0005", "0006", "0007"])].drop(columns="source")


def compacted(d):
    t = bf.merged(d); both = bf.reconcile(d); n = both.bucket.dt.date.value_counts()
    g = t.groupby("day").agg(minutes=("bucket", "size"), speed_sum=("speed_sum", "sum"), vehicle_count=("vehicle_count", "sum")).reset_index()
    return g.assign(replaced=[n.get(x, 0) for x in g.day])


def travel(d):
    e = bf.episodes(d); rel = bf.relations(d); starts = e.groupby("monitor_id").start_bucket.apply(list).to_dict(); pairs = set()
    for _, g in rel.groupby("target_id"):
        at = dict(zip(g.position, g.monitor_id)); pairs |= {(at[p], at[p - 1]) for p in at if p - 1 in at and at[p] != at[p - 1]}
    out = []
    for down, up in pairs:
        delays = [min([(u - s) / MIN for u in starts.get(up, []) if 0 < (u - s) / MIN <= 30], default=None) for s in starts.get(down, [])]
        got = [x for x in delays if x is not None]
        if delays:
            out.append((down, up, len(delays), len(got), np.mean(got) if got else None, min(got, default=None), max(got, default=None)))
    return pd.DataFrame(out, columns=["downstream", "upstream", "jams", "reached", "mean_delay_min", "min_delay_min", "max_delay_min"])


def related(d):
    t = bf.merged(d); t["mean"] = t.speed_sum / t.vehicle_count
    series = {m: g.set_index("bucket")["mean"] for m, g in t.groupby("monitor_id")}; out = []
    for m, own in series.items():
        found = []
        for o, other in series.items():
            both = pd.concat([own, other.set_axis(other.index + MIN)], axis=1, join="inner").to_numpy()
            if o != m and len(both) >= 60 and both.std(0).all():
                c = np.corrcoef(both.T)[0, 1]
                if c >= 0.5:
                    found.append((-c, o, len(both)))
        out += [(m, o, n, -c) for c, o, n in sorted(found)[:4]]
    return pd.DataFrame(out, columns=["monitor_id", "related_id", "pairs", "correlation"])


def drives(d):
    t = bf.merged(d); known = {(m, b): (s, c) for m, b, s, c in zip(t.monitor_id, t.bucket, t.speed_sum, t.vehicle_count)}; out = []
    for road, g in bf.load(d, "monitor_sites").dropna(subset="position_m").groupby("corridor"):
        stops = g.sort_values(["position_m", "monitor_id"])[["monitor_id", "position_m"]].to_numpy().tolist()
        for leave in SPAN if len(stops) > 1 else []:
            s = filled = 0
            for (m, a), (_, b) in zip(stops, stops[1:]):
                total, cars = known.get((m, (leave + pd.Timedelta(seconds=s)).floor("min")), (None, 1))
                filled += total is None
                speed = Fraction(60) if total is None else max(Fraction(int(total), int(cars)), Fraction(1))
                s += int(Fraction(36, 10) * int(b - a) / speed)
            out.append((road, leave, int(stops[-1][1] - stops[0][1]), s, filled))
    return pd.DataFrame(out, columns=["corridor", "departure", "distance_m", "travel_s", "filled"])


def review(d):
    mv = bf.load(d, "model_versions").drop_duplicates(["target_id", "version"]); rel = bf.relations(d); n = rel.groupby("target_id").position.nunique()
    lab = bf.labels(d); at = {(g, b): c for g, b, c in zip(lab.target_id, lab.bucket, lab.label)}; out = []
    cur = bf.current(d).set_index("target_id").version; total = bf.merged(d)
    for g, versions in mv.groupby("target_id"):
        anchors = [(g, b) for b in SPAN if (g, b) in at and (g, b - MIN) in at]; rows = []
        vectors = bf.features_for(anchors, total, rel, 60.0)
        for v in versions.itertuples():
            if anchors and len(v.weights) == 7 and all(len(w) == 3 * n.get(g, 0) for w in v.weights) and (v.intercepts is None or len(v.intercepts) == 7):
                hit = sum(bf.predict(v.weights, v.intercepts, x) == at[a] for a, x in zip(anchors, vectors))
                rows.append((hit, v.trained_at, v.version))
        out += [(g, r[2], len(anchors), r[0], sum(at[a] == at[g, a[1] - MIN] for a in anchors), r[2] == cur[g], r == max(rows)) for r in rows]
    return pd.DataFrame(out, columns=["target_id", "version", "n", "class_hits", "no_change_hits", "is_current", "is_best"])
