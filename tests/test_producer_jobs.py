"""Producer runs: effective parameters, generated events and the laws of each send order."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from tests import model
from watermill.plans import producer_jobs as jobs

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def runs_by_id(spark, folder):
    return {r.run_id: r for r in jobs.resolve_producer_runs(spark, folder).collect()}


def test_resolve_producer_runs(spark, odd):
    raw = {r.run_id: r for r in spark.read.parquet(f"{odd}/producer_runs.parquet").collect()}
    for run_id, r in runs_by_id(spark, odd).items():
        stored = raw[run_id]
        want = stored.mode.upper() if stored.mode.upper() in ("NORMAL", "OUT_OF_ORDER", "LATE_EVENTS") else None
        assert r.mode == want and r.accepted == (want is not None)
        assert r.event_count == (40 if stored.event_count is None else stored.event_count)
        assert r.interval_ms == (400 if stored.interval_ms is None else stored.interval_ms)


def test_generate_events(spark, sf001):
    runs = runs_by_id(spark, sf001)
    rows = jobs.generate_events(spark, sf001).collect()
    assert len(rows) == sum(r.event_count for r in runs.values() if r.accepted)
    assert len({r.event_id for r in rows}) == len(rows)
    for e in rows:
        run = runs[e.run_id]
        assert UUID4.match(e.event_id)
        assert e.user_id == f"user-{e.i % 5}"
        assert e.event_type == ("click" if e.i % 2 == 0 else "view")
        shift = dt.timedelta(milliseconds=e.i * run.interval_ms - (e.i % 7) * 200)
        assert e.event_time == run.started_at + shift


def _by_run(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.run_id].append(r)
    return out


def test_replay_normal(spark, sf001):
    assert all(r.send_index == r.i for r in jobs.replay_normal(spark, sf001).collect())


def test_replay_out_of_order_laws(spark, sf001):
    for run_id, rows in _by_run(jobs.replay_out_of_order(spark, sf001).collect()).items():
        assert sorted(r.send_index for r in rows) == list(range(len(rows)))
        order = [r.i for r in sorted(rows, key=lambda r: r.send_index)]
        unsent = sorted(order)
        for i in order:
            assert i in unsent[:8]
            unsent.remove(i)


def test_reorder_buffer_skips_the_oldest_as_often_as_stated(spark):
    from watermill.operators.replay import replay_out_of_order

    n = 1_000_000
    events = spark.range(n).select(F.lit(1).alias("run_id"), F.col("id").alias("i"), F.lit(n).alias("event_count"))
    sent = replay_out_of_order(events).toPandas().sort_values("send_index")
    assert (sent["send_index"].to_numpy() == range(n)).all()
    order = sent["i"].to_numpy()
    # An event skips the oldest when an older one is sent after it.
    oldest_left = pd.Series(order[::-1]).cummin().to_numpy()[::-1]
    share = (order[:-7] > oldest_left[:-7]).mean()
    assert abs(share - 0.25 * 7 / 8) < 0.002, share


def test_replay_late_laws(spark, sf001):
    held = rest = 0
    for run_id, rows in _by_run(jobs.replay_late(spark, sf001).collect()).items():
        n = len(rows)
        assert sorted(r.send_index for r in rows) == list(range(n))
        order = sorted(rows, key=lambda r: r.send_index)
        kept = [r.i for r in order if not r.held]
        late = [r.i for r in order if r.held]
        assert [r.i for r in order] == sorted(kept) + sorted(late)
        for r in rows:
            if r.i % 8 == 7:
                assert r.held
            else:
                rest += 1
                held += r.held
    assert abs(held / rest - 0.12) < 0.05, held / rest


def test_normal_runs_follow_the_rules(spark, sf001):
    runs = runs_by_id(spark, sf001)
    events = _by_run(jobs.generate_events(spark, sf001).collect())
    counts = {r.run_id: r for r in jobs.replay_status_counts(spark, sf001).collect()}
    log = _by_run(jobs.scenario_backtest(spark, sf001).collect())
    for run_id, run in runs.items():
        if not run.accepted:
            assert run_id not in counts
            continue
        c = counts[run_id]
        assert c.events == c.on_time + c.late + c.dropped == run.event_count
        if run.mode != "NORMAL":
            continue
        arrivals = [(e.i, int(e.event_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
                    for e in sorted(events[run_id], key=lambda e: e.i)]
        statuses, firings, _ = model.run(arrivals, 10_000, 5_000, 5_000)
        tally = defaultdict(int)
        for _, s in statuses.values():
            tally[s] += 1
        assert (c.on_time, c.late, c.dropped) == (tally["on_time"], tally["late"], tally["dropped"])
        got = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.event_count,
                      r.firing, r.cause_index) for r in log.get(run_id, []))
        assert got == sorted(firings)


def test_produce_events_job(spark, sf001, scratch_dir):
    out = jobs.produce_events_job(spark, sf001, target=f"{scratch_dir}/produced")
    events = jobs.generate_events(spark, sf001)
    assert out.count() == events.count() == out.select("msg_key").distinct().count()
    joined = out.join(events, out.msg_key == events.event_id)
    assert joined.count() == events.count()
    assert joined.where(~F.col("value").contains(F.concat(F.lit('"event_id":"'), F.col("event_id")))).count() == 0


def test_resolution_matches_sql(spark, odd):
    from tests.compare import assert_matches_sql, duck
    from watermill.plans import producer_sql

    con = duck(odd)
    assert_matches_sql(jobs.resolve_producer_runs(spark, odd), con, producer_sql.RESOLVE_PRODUCER_RUNS_SQL)
    assert_matches_sql(jobs.resolve_job_configs(spark, odd), con, producer_sql.RESOLVE_JOB_CONFIGS_SQL)
    assert_matches_sql(jobs.replay_normal(spark, odd), con, producer_sql.REPLAY_NORMAL_SQL)


def _scenario(spark, mode_fn):
    from watermill.operators import lateness as lt
    from watermill.operators import replay as rp
    from watermill.settings import WindowSettings

    # A made-up run: 50 events, 400 ms apart, starting at 2024-01-01T00:00:00Z.
    runs = spark.createDataFrame([(1, 50, 400, dt.datetime(2024, 1, 1))],
                                 "run_id bigint, event_count int, interval_ms bigint, started_at timestamp")
    sent = mode_fn(rp.generate_events(runs))
    events = sent.select("run_id", F.col("send_index").cast("bigint").alias("seq"),
                         F.unix_millis("event_time").alias("t"), "i")
    st = WindowSettings(10_000, 5_000, 5_000)
    status = lt.statuses(events, st, keys=["run_id"]).persist()
    log = sorted((r.w_start - 1_704_067_200_000, r.event_count, r.firing, r.fired_seq)
                 for r in lt.firings(status, st, keys=["run_id"]).collect())
    return status, log


def test_normal_run_scenario(spark):
    from watermill.operators import replay as rp

    status, log = _scenario(spark, rp.replay_normal)
    offsets = sorted(r.t - 1_704_067_200_000 for r in status.collect())[:9]
    assert offsets == [0, 200, 400, 600, 800, 1000, 1200, 2800, 3000]
    assert log == [(0, 28, "on_time", 40)]


def test_late_run_scenario(spark):
    from watermill.operators import replay as rp

    status, log = _scenario(spark, lambda ev: rp.replay_late(ev, p=0.0))
    tally = {s: status.where(F.col("status") == s).count() for s in ("on_time", "late", "dropped")}
    assert tally == {"on_time": 47, "late": 3, "dropped": 0}
    # Held events (i = 7, 15, 23, ...) follow the 44 others; the first window fires on time at
    # the arrival of i = 40 and is corrected by the held i = 7, 15 and 23.
    assert log[:4] == [(0, 25, "on_time", 35), (0, 26, "late", 44), (0, 27, "late", 45), (0, 28, "late", 46)]
