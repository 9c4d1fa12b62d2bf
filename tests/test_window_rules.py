"""The window rules on small hand-made streams: threshold cases and random streams checked
against an event-by-event model."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import model
from watermill.operators import lateness as lt
from watermill.settings import WindowSettings

S, O, L = 10_000, 5_000, 5_000

# Threshold cases: (seq, seconds after T0) with the status each must get.
THRESHOLDS = [
    (0, 1.000, "on_time"), (1, 9.999, "on_time"), (2, 10.000, "on_time"), (3, 14.999, "on_time"),
    (4, 3.000, "on_time"), (5, 15.000, "on_time"), (6, 4.000, "late"), (7, 19.999, "on_time"),
    (8, 5.000, "late"), (9, 20.000, "on_time"), (10, 6.000, "dropped"), (11, 46.000, "on_time"),
    (12, 35.000, "late"), (13, 25.000, "dropped"),
]
T0 = 1_704_067_200_000  # 2024-01-01T00:00:00Z in ms


def frame(spark, rows):
    return spark.createDataFrame([(s, t) for s, t in rows], "seq bigint, t bigint")


def threshold_statuses(spark):
    rows = [(s, T0 + int(round(sec * 1000))) for s, sec, _ in THRESHOLDS]
    return lt.statuses(frame(spark, rows), WindowSettings(S, O, L), blocks=3)


def test_threshold_statuses(spark):
    got = {r.seq: r.status for r in threshold_statuses(spark).collect()}
    assert got == {s: status for s, _, status in THRESHOLDS}


def test_threshold_firings(spark):
    st_ = WindowSettings(S, O, L)
    log = lt.firings(threshold_statuses(spark), st_, blocks=2).collect()
    got = sorted(((r.w_start - T0) // 1000, r.event_count, r.firing, r.fired_seq) for r in log)
    assert got == sorted([
        (0, 3, "on_time", 5), (0, 4, "late", 6), (0, 5, "late", 8),
        (10, 4, "on_time", 11), (20, 1, "on_time", 11), (30, 1, "late", 12),
    ])


def test_threshold_settled_counts(spark):
    st_ = WindowSettings(S, O, L)
    status = threshold_statuses(spark)
    settled = {(r.w_start - T0) // 1000: r.event_count for r in lt.settled_counts(status, st_).collect()}
    assert settled == {0: 5, 10: 4, 20: 1, 30: 1}
    flushed = {(r.w_start - T0) // 1000: r.event_count for r in lt.settled_counts(status, st_, flush=True).collect()}
    assert flushed == {0: 5, 10: 4, 20: 1, 30: 1, 40: 1}


def test_no_lateness_means_no_late_rows(spark):
    rows = [(s, T0 + int(round(sec * 1000))) for s, sec, _ in THRESHOLDS]
    status = lt.statuses(frame(spark, rows), WindowSettings(S, O, 0))
    assert status.where(F.col("status") == "late").count() == 0


streams = st.lists(st.tuples(st.integers(min_value=-30_000, max_value=120_000)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=streams, blocks=st.integers(min_value=1, max_value=5), lateness=st.sampled_from([0, 3_000, 5_000]))
def test_random_streams_match_model(spark, times, blocks, lateness):
    rows = [(i * 7 + 3, t) for i, (t,) in enumerate(times)]
    st_ = WindowSettings(S, O, lateness)
    statuses, firings, settled = model.run(rows, S, O, lateness)
    status_df = lt.statuses(frame(spark, rows), st_, blocks=blocks).persist()
    got_status = {r.seq: (r.w_start, r.status) for r in status_df.collect()}
    assert got_status == statuses
    got_firings = sorted((r.w_start, r.event_count, r.firing, r.fired_seq)
                         for r in lt.firings(status_df, st_, blocks=blocks).collect())
    assert got_firings == sorted(firings)
    got_settled = {r.w_start: r.event_count for r in lt.settled_counts(status_df, st_).collect()}
    assert got_settled == settled
    status_df.unpersist()


def test_split_blocks_keep_the_order(spark):
    from watermill.operators.scan import Cuts, Scan, block_column, running

    rows = [(i * 3 + 1, (i * 7919) % 1000) for i in range(3000)]
    df = frame(spark, rows)
    cuts = Cuts((1000.0, 3000.0, 6000.0), 4)
    blocked, n = block_column(df, "seq", cuts=cuts)
    assert n == 16
    got = sorted((r.seq, r._block) for r in blocked.collect())
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
    assert len({b for _, b in got}) > 4
    scanned = running(df, "seq", [Scan("m", "t", "max", inclusive=False), Scan("c", "t", "sum")], cuts=cuts)
    want_m, want_c, best, total = {}, {}, None, 0
    for s, t in rows:
        want_m[s] = best
        total += t
        want_c[s] = total
        best = t if best is None else max(best, t)
    for r in scanned.collect():
        assert r.m == want_m[r.seq] and r.c == want_c[r.seq]


def test_hot_key_is_spread_over_blocks(spark):
    from watermill.operators.scan import Cuts, Scan, block_column, running

    # Made-up events: one user holds a third of all rows.
    rows = [(i, (i * 37) % 500, "hot" if i % 3 == 0 else f"u{i % 50}") for i in range(3000)]
    df = spark.createDataFrame(rows, "seq bigint, t bigint, user_id string")
    cuts = Cuts((500.0, 1000.0, 1500.0, 2000.0, 2500.0), 1)
    blocked, _ = block_column(df, "seq", cuts=cuts)
    hot_blocks = {r._block for r in blocked.where("user_id = 'hot'").select("_block").distinct().collect()}
    assert len(hot_blocks) == 6
    scanned = running(df, "seq", [Scan("n", "t", "sum"), Scan("m", "t", "max", inclusive=False)], ["user_id"],
                      cuts=cuts)
    totals, best = {}, {}
    want = {}
    for s, t, u in rows:
        want[s] = (totals.get(u, 0) + t, best.get(u))
        totals[u] = totals.get(u, 0) + t
        best[u] = t if u not in best else max(best[u], t)
    assert {r.seq: (r.n, r.m) for r in scanned.collect()} == want
