"""The public operators composed with ``df.transform`` on small hand-made events."""

from __future__ import annotations

import datetime as dt
from functools import partial

from watermill import api

T0 = dt.datetime(2024, 1, 1)
# (seq, seconds after T0, user) -- the threshold cases of the window rules.
EVENTS = [(0, 1.0, "u1"), (1, 9.999, "u2"), (2, 10.0, "u1"), (3, 14.999, "u1"), (4, 3.0, "u2"), (5, 15.0, "u1"),
          (6, 4.0, "u1"), (7, 19.999, "u2"), (8, 5.0, "u1"), (9, 20.0, "u1"), (10, 6.0, "u1"), (11, 46.0, "u2"),
          (12, 35.0, "u1"), (13, 25.0, "u1")]


def events(spark):
    rows = [(s, T0 + dt.timedelta(seconds=x), u) for s, x, u in EVENTS]
    return spark.createDataFrame(rows, "seq bigint, event_time timestamp, user_id string")


def sec(ts):
    return (ts - T0).total_seconds()


def test_window_operators_compose(spark):
    df = events(spark)
    status = {r.seq: r.status for r in df.transform(partial(api.classify_lateness, size=10, delay=5, lateness=5)).collect()}
    assert [status[i] for i in range(14)] == ["on_time"] * 6 + ["late", "on_time", "late", "on_time", "dropped",
                                                                 "on_time", "late", "dropped"]
    firings = sorted((sec(r.window_start), r.event_count, r.firing, r.fired_seq)
                     for r in df.transform(api.window_firings).collect())
    assert firings == [(0, 3, "on_time", 5), (0, 4, "late", 6), (0, 5, "late", 8), (10, 4, "on_time", 11),
                       (20, 1, "on_time", 11), (30, 1, "late", 12)]
    settled = {sec(r.window_start): r.event_count for r in df.transform(api.final_counts).collect()}
    assert settled == {0: 5, 10: 4, 20: 1, 30: 1}
    flushed = {sec(r.window_start): r.event_count for r in df.transform(partial(api.final_counts, flush=True)).collect()}
    assert flushed[40] == 1
    wm = {r.seq: r.watermark for r in df.transform(api.with_watermark).collect()}
    assert wm[0] is None and wm[1] == T0 + dt.timedelta(seconds=1 - 5.001)
    lines = [r.line for r in df.transform(api.final_counts).transform(api.format_summaries).orderBy("window_start").collect()]
    assert lines[0] == "Window[2024-01-01T00:00:00Z - 2024-01-01T00:00:10Z]: count=5"


def test_trailing_aggregate_by_user(spark):
    df = events(spark).withColumn("v", (api.F.col("seq") % 3).cast("double"))
    got = {r.seq: r for r in df.transform(partial(api.trailing_aggregate, span=10, values=("v",), keys=("user_id",))).collect()}
    ms = {s: round(x * 1000) for s, x, _ in EVENTS}
    for s, x, u in EVENTS:
        frame = [(s2, x2) for s2, x2, u2 in EVENTS if u2 == u and ms[s] - 10_000 < ms[s2] <= ms[s]]
        assert got[s].trailing_count == len(frame)
        assert got[s].trailing_sum_v == sum(float(s2 % 3) for s2, _ in frame)


def test_codec_round_trip(spark):
    df = events(spark).withColumn("event_id", api.F.col("seq").cast("string")).withColumn("event_type", api.F.lit("view"))
    msgs = df.transform(api.encode_events)
    back = msgs.transform(partial(api.decode_events, on_error="fail"))
    assert sorted((r.event_id, r.user_id, r.event_time) for r in back.collect()) == sorted(
        (str(s), u, T0 + dt.timedelta(seconds=x)) for s, x, u in EVENTS)
