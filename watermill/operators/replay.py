"""The load producer's events and send orders, as table operators.

A producer run makes ``n`` synthetic events and sends them in one of three orders.  Here a
run is a row of a runs table; its events are generated in parallel and each gets a
``send_index`` (its position in the run's send order), so any send order can be replayed
through the window job to backtest its settings.  Random choices come from a seeded hash of
``(seed, run_id, i)``: the same run always gives the same events and order, also when a task
is re-executed after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watermill.operators.scan import Scan, running

NORMAL, OUT_OF_ORDER, LATE_EVENTS = "NORMAL", "OUT_OF_ORDER", "LATE_EVENTS"
MODES = (NORMAL, OUT_OF_ORDER, LATE_EVENTS)

# Producer constants: events per run and pause between sends when not given, users cycled
# through, event-time skew cycle and step, reorder buffer size and probability, late-hold
# rule (every 8th event at index 7, plus a random share) and its probability.
DEFAULT_EVENT_COUNT = 40
DEFAULT_INTERVAL_MS = 400
USER_MODULO = 5
SKEW_CYCLE = 7
SKEW_STEP_MS = 200
REORDER_BUFFER = 8
REORDER_PROBABILITY = 0.25
# Sends an event is followed for; the chance that one waits longer is below 1e-28.
MAX_WAIT = 64
LATE_MODULO = 8
LATE_INDEX = 7
LATE_PROBABILITY = 0.12

# Events per generated chunk: a run's indexes are first cut into chunks that spread over
# tasks, so one very large run does not become one task.
CHUNK = 100_000


def unit_hash(seed: int | str, tag: str, *cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of ``(seed, tag, cols)``."""
    h = F.xxhash64(F.lit(str(seed)), F.lit(tag), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def uuid4_text(seed: int | str, *cols: Column) -> Column:
    """A version-4 UUID as lower-case text, drawn from MD5 of ``(seed, cols)``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3),
                    F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12))


def generate_events(runs: DataFrame, seed: int = 42) -> DataFrame:
    """Synthetic events of every run: ``run_id, i, event_id, user_id, event_type, event_time`` plus run columns.

    ``runs`` needs ``run_id``, ``event_count``, ``interval_ms`` and ``started_at`` (effective
    values).  Event ``i`` has user ``user-(i mod 5)``, type ``click`` for even ``i`` else
    ``view``, and time ``started_at + i * interval_ms - (i mod 7) * 200 ms``.
    """
    n = F.col("event_count").cast("bigint")
    chunks = runs.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / CHUNK).cast("bigint"))))
    # Spread chunks over tasks before they expand into events.
    chunks = chunks.repartition("run_id", "_chunk")
    lo = F.col("_chunk") * CHUNK
    hi = F.least(lo + CHUNK, n) - 1
    ev = chunks.withColumn("i", F.explode(F.sequence(lo, hi))).drop("_chunk")
    i = F.col("i")
    shift_ms = i * F.col("interval_ms") - F.pmod(i, F.lit(SKEW_CYCLE)) * SKEW_STEP_MS
    return ev.withColumns({
        "i": i.cast("int"),
        "event_id": uuid4_text(seed, F.col("run_id"), i),
        "user_id": F.concat(F.lit("user-"), F.pmod(i, F.lit(USER_MODULO)).cast("string")),
        "event_type": F.when(F.pmod(i, F.lit(2)) == 0, F.lit("click")).otherwise(F.lit("view")),
        "event_time": F.timestamp_millis(F.unix_millis(F.col("started_at")) + shift_ms),
    })


def replay_normal(events: DataFrame) -> DataFrame:
    """NORMAL: events are sent in creation order."""
    return events.withColumn("send_index", F.col("i"))


def replay_out_of_order(events: DataFrame, seed: int = 42, p: float = REORDER_PROBABILITY,
                        buffer: int = REORDER_BUFFER) -> DataFrame:
    """OUT_OF_ORDER: an 8-event reorder buffer that sometimes sends a random buffered event.

    At send ``s`` the buffer holds the ``buffer`` oldest unsent events in order; the pick is slot 0,
    or with probability ``p`` any slot alike.  Event ``i`` enters the last slot at send ``i - buffer + 1``
    and moves one slot forward whenever an earlier slot is picked, so its send follows from the picks
    alone and every event is placed by itself, without a shuffle.  ``events`` carry ``event_count``,
    the length of their run.
    """
    i, n = F.col("i").cast("bigint"), F.col("event_count").cast("bigint")

    def step(slot: Column, send: Column) -> Column:
        u = unit_hash(seed, "pick", F.col("run_id"), send)
        held = F.least(F.lit(buffer), n - send)
        pick = F.when(u < p, F.floor(u / p * held)).otherwise(F.lit(0)).cast("bigint")
        # A sent event keeps its send as -1 - send.
        return F.when(slot < 0, slot).when(pick == slot, -1 - send).when(pick < slot, slot - 1).otherwise(slot)

    first = F.greatest(i - (buffer - 1), F.lit(0).cast("bigint"))
    slot = F.least(i, F.lit(buffer - 1).cast("bigint"))
    sent = F.aggregate(F.sequence(first, first + (MAX_WAIT - 1)), slot, step)
    return events.withColumn("send_index", (-1 - sent).cast("int"))


def replay_late(events: DataFrame, seed: int = 42, p: float = LATE_PROBABILITY) -> DataFrame:
    """LATE_EVENTS: hold back every event with ``i mod 8 = 7`` and, independently, a share ``p``
    of the rest; send the others in order, then the held ones in order (adds ``held``)."""
    i = F.col("i").cast("bigint")
    held = (F.pmod(i, F.lit(LATE_MODULO)) == LATE_INDEX) | (unit_hash(seed, "late", F.col("run_id"), i) < F.lit(p))
    flagged = events.withColumn("held", held).withColumn("_h", F.col("held").cast("int"))
    scanned = running(flagged, "i", [Scan("_held_upto", "_h", "sum")], ["run_id"])
    # Events each run sends before its held ones (partially aggregated, one row per run).
    kept = flagged.groupBy("run_id").agg(F.count(F.when(~F.col("held"), 1)).alias("_kept"))
    scanned = scanned.join(kept, "run_id")
    kept_total = F.col("_kept")
    held_before = F.col("_held_upto") - F.col("_h")
    send = F.when(F.col("held"), kept_total + held_before).otherwise(i - held_before)
    return scanned.withColumn("send_index", send.cast("int")).drop("_h", "_held_upto", "_kept")


def replay(events: DataFrame, seed: int = 42) -> DataFrame:
    """Give every event its ``send_index`` by its run's ``mode`` (one of ``MODES``)."""
    mode = F.col("mode")
    normal = replay_normal(events.where(mode == NORMAL))
    ooo = replay_out_of_order(events.where(mode == OUT_OF_ORDER), seed)
    late = replay_late(events.where(mode == LATE_EVENTS), seed).drop("held")
    return normal.unionByName(ooo).unionByName(late)
