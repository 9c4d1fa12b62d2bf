"""Sessions against a model that takes one event after the other."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows
from watermill.operators.sessions import session_gaps
from watermill.plans import arrival_jobs


def plain_sessions(events, gap, delay, lateness):
    """Events are (user, t) in arrival order."""
    times, spans, status, newest = defaultdict(list), defaultdict(list), defaultdict(list), None
    for user, t in events:
        if user is not None:
            live = [s for s in spans[user] if newest is None or newest < s[1] + delay + lateness]
            met = [s for s in live if s[0] <= t + gap and s[1] >= t]
            end = max([t + gap, *(s[1] for s in met)])
            taken = "on_time" if newest is None or newest < end + delay else "late" if newest < end + delay + lateness else "dropped"
            if taken != "dropped":
                live = [s for s in live if s not in met] + [(min([t, *(s[0] for s in met)]), end)]
            spans[user] = live
            times[user].append(t)
            status[user].append((t, taken))
        newest = t if newest is None else max(newest, t)
    found = []
    for user, own in times.items():
        own.sort()
        cuts = [i for i, t in enumerate(own) if i == 0 or t - own[i - 1] > gap] + [len(own)]
        for a, b in zip(cuts, cuts[1:]):
            mine = [s for t, s in status[user] if own[a] <= t <= own[b - 1]]
            found.append((user, own[a], own[b - 1], b - a, *(mine.count(s) for s in ("on_time", "late", "dropped"))))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_match_a_plain_model(spark, seed):
    rng = random.Random(seed)
    # Made up for the test: one user holds a third of all events; many come late, some by hours.
    events, now = [], 0
    for _ in range(2500):
        now += rng.choice([0, 0, 1, 2, 9])
        user = rng.choice(["hot", "hot", "a", "b", "", None]) if now % 1000 < 900 else "rare"
        events.append((user, now - rng.choice([0, 0, 0, 5, 12, 30, 60, 400])))
    rows = [(i, user, t) for i, (user, t) in enumerate(events)]
    rows += [rows[7], rows[900], (5000, "hot", None)]
    found = session_gaps(spark.createDataFrame(rows, "seq bigint, user_id string, t bigint").repartition(4), 10, 3, 4)
    expected = plain_sessions(events, 10, 3, 4)
    assert_same_rows([tuple(row) for row in found.collect()], expected)
    assert all(sum(row[i] for row in expected) for i in (4, 5, 6))


def test_job_on_landed_events(spark, odd):
    table = spark.read.parquet(f"{odd}/arrivals.parquet").where("event_time is not null").selectExpr("seq", "user_id", "unix_millis(event_time)")
    events = [(user, t) for _, user, t in sorted({tuple(row) for row in table.collect()}, key=lambda row: row[0])]
    epoch = dt.datetime(1970, 1, 1)
    found = [(r[0], *(round((x - epoch).total_seconds() * 1000) for x in r[1:3]), *r[3:]) for r in arrival_jobs.session_gaps(spark, odd).collect()]
    assert_same_rows(found, plain_sessions(events, 60_000, 5_000, 5_000))


def test_no_events_no_sessions(spark):
    assert session_gaps(spark.createDataFrame([], "seq bigint, user_id string, t bigint"), 10, 3, 4).count() == 0
