"""Trailing quantiles against sorted frames, for sparse, dense and skewed events."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import duck
from watermill.operators.trailing_quantiles import trailing_quantiles
from watermill.plans.topic_sql import RECORD_DELAYS_SQL
from watermill.plans.trailing_jobs import trailing_delay_quantiles

SHARES = (0.5, 0.95)


def assert_ranks(times, values, found, span):
    """Every answer is a value of its frame, at a rank within 1 % of the frame and one row."""
    order = np.argsort(times, kind="stable")
    times, values = times[order], values[order]
    assert sorted(found) == sorted(set(times.tolist()))
    for t, (count, quantiles) in found.items():
        frame = np.sort(values[np.searchsorted(times, t - span, "right"):np.searchsorted(times, t, "right")])
        assert count == len(frame)
        for share, value in zip(SHARES, quantiles, strict=True):
            low, high = np.searchsorted(frame, value, "left") + 1, np.searchsorted(frame, value, "right")
            assert low <= high, (t, value)
            wanted = share * count
            assert max(low - wanted, wanted - high, 0) <= 0.01 * count + 1, (t, count, low, high)


@pytest.mark.parametrize("blocks", [1, 5])
def test_ranks_of_made_up_events(spark, blocks):
    # Made-up events: a quiet stretch, then a dense one, equal times, and two groups of which one is null.
    random = np.random.default_rng(7)
    quiet = random.integers(-3000, 5000, 60)
    dense = np.sort(random.integers(5000, 7500, 20_000))
    times = np.concatenate([quiet, dense])
    values = random.integers(-10**9, 10**9, len(times)) + dense[-1] * np.arange(len(times))
    rows = [(None, int(t), int(v)) for t, v in zip(times, values)] + [("b", int(t), int(v)) for t, v in zip(quiet, values)]
    rows += [("b", None, 1), ("b", 3, None)]
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint")
    found = {None: {}, "b": {}}
    for row in trailing_quantiles(df, "v", SHARES, 1000, keys=["k"], blocks=blocks).collect():
        found[row.k][row.t] = (row.trailing_count, row.trailing_quantiles)
    assert_ranks(times, values, found[None], 1000)
    assert_ranks(quiet, values[:len(quiet)], found["b"], 1000)


def test_no_events(spark):
    assert trailing_quantiles(spark.createDataFrame([], "t bigint, v bigint"), "v", SHARES).count() == 0


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_delays_of_a_topic(spark, request, which):
    folder = request.getfixturevalue(which)
    records = duck(folder).execute(RECORD_DELAYS_SQL).fetchnumpy()
    rows = trailing_delay_quantiles(spark, folder).collect()
    assert sorted((r.partition, r.offset) for r in rows) == sorted(zip(records["partition"].tolist(), records["offset"].tolist()))
    time_of = dict(zip(zip(records["partition"].tolist(), records["offset"].tolist()), records["t"].tolist()))
    found = {time_of[r.partition, r.offset]: (r.event_count, (r.p50_ms, r.p95_ms)) for r in rows}
    assert_ranks(np.asarray(records["t"]), np.asarray(records["delay"]), found, 1_800_000)
