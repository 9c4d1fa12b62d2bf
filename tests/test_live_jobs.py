"""The live variants of the window job, checked against a record-by-record simulation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from watermill.plans import live_jobs, topic_jobs

S, O, L = 10_000, 5_000, 5_000
EPOCH = dt.datetime(1970, 1, 1)


def ms(ts):
    return (ts - EPOCH) // dt.timedelta(milliseconds=1)


def records(spark, folder):
    """Valid records of the topic in arrival order: (partition, offset, t, append_ms)."""
    rows = live_jobs.valid_topic_records(spark, folder, "events").orderBy("seq").collect()
    return [(r.partition, r.offset, r.t, r.append_ms) for r in rows]


def simulate(recs, watermark_before):
    """Window firings given, for each record index, the largest event time the watermark reflects."""
    counts, fired, log = {}, set(), []
    for k, (p, o, t, a) in enumerate(recs):
        m = watermark_before(k)
        start = t - t % S
        end = start + S
        c = counts.setdefault(start, [0, 0])
        if m is None or m < end + O:
            c[0] += 1
        elif m < end + O + L:
            c[1] += 1
            log.append((start, c[0] + c[1], "late", p, o))
    return counts, log


def test_partitioned_watermarks(spark, sf0001):
    recs = records(spark, sf0001)
    parts = sorted({p for p, *_ in recs})

    def m_min(k):
        seen = {}
        for p, o, t, a in recs[:k]:
            seen[p] = max(seen.get(p, t), t)
        return min(seen.values()) if len(seen) == len(parts) else None

    mins = [m_min(k) for k in range(len(recs) + 1)]
    counts, late_log = simulate(recs, lambda k: mins[k])
    on_time_log = []
    for start, (on_time, _) in counts.items():
        if on_time == 0:
            continue
        for k in range(len(recs)):
            if mins[k + 1] is not None and mins[k + 1] >= start + S + O:
                on_time_log.append((start, on_time, "on_time", recs[k][0], recs[k][1]))
                break
    got = live_jobs.partitioned_watermark_firings(spark, sf0001).collect()
    got = sorted((ms(r.window_start), r.event_count, r.firing, r.cause_partition, r.cause_offset) for r in got)
    assert got == sorted(on_time_log + late_log)


def test_timer_watermark(spark, sf0001):
    recs = records(spark, sf0001)
    tick = 200

    def m_timer(k):
        cut = recs[k][3] - recs[k][3] % tick
        ts = [t for p, o, t, a in recs if a < cut]
        return max(ts) if ts else None

    counts, late_log = simulate(recs, m_timer)
    got = live_jobs.live_timer_watermark_firings(spark, sf0001).collect()
    got_late = sorted((ms(r.window_start), r.event_count, r.firing, r.cause_partition, r.cause_offset)
                      for r in got if r.firing == "late")
    assert got_late == sorted(late_log)
    on_time = {ms(r.window_start): r for r in got if r.firing == "on_time"}
    for start, (n, _) in counts.items():
        closing = [a for p, o, t, a in recs if t >= start + S + O]
        if n == 0 or not closing:
            assert start not in on_time
            continue
        r = on_time[start]
        first = min(closing)
        assert r.event_count == n
        assert ms(r.fired_at) == first - first % tick + tick


def test_partitioned_never_earlier_than_single_watermark(spark, sf0001):
    single = topic_jobs.window_count_job_quarantine(spark, sf0001).where(F.col("firing") == "on_time")
    multi = live_jobs.partitioned_watermark_firings(spark, sf0001).where(F.col("firing") == "on_time")
    assert multi.count() <= single.count()
