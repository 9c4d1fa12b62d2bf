"""Sessions of a key's events by gaps in event time, and how a live job would have taken their events.

A live job knows only what has arrived.  An event opens a span of one gap's length and merges with the
spans of its user that it touches, as long as those live; it is judged against the end of what comes out.
Spans never reach over a gap, so each session can be judged apart once ``M``, the newest time of earlier
arrivals, is known.  An event that arrives before its own span would close is on time whatever the others
did.  Only sessions with an event behind that are followed arrival by arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watermill.operators.lateness import with_max_before
from watermill.operators.scan import Scan, running
from watermill.settings import materialize

# Stands for "no earlier arrival"; far below any event time.
NO_ARRIVAL = -(1 << 62)


def session_gaps(events: DataFrame, gap_ms: int, delay_ms: int, lateness_ms: int, key: str = "user_id") -> DataFrame:
    """One row per session: ``key``, ``start`` and ``end`` (first and last time), ``events``, ``on_time``, ``late``, ``dropped``.

    ``events`` have a unique arrival number ``seq`` (rows that repeat it are copies) and a time ``t`` in
    milliseconds; rows without a time are left out.  A session ends where a key's next time is more than
    ``gap_ms`` later.  Rows with a null key have no session but move ``M`` like all others.
    """
    arrived = with_max_before(events.select("seq", key, "t").where("t is not null"))
    rows = arrived.where(F.col(key).isNotNull()).select(key, "seq", "t", F.coalesce("M", F.lit(NO_ARRIVAL)).alias("M"))
    rows = running(rows, "t", [Scan("previous", "t", "max", inclusive=False)], [key])
    opens = F.col("previous").isNull() | (F.col("t") - F.col("previous") > gap_ms)
    # Of equal times one opens the session, and all belong to it.
    rows = running(rows.withColumn("opened", F.when(opens, F.col("t"))), "t", [Scan("start", "opened", "max")], [key], peers=True)
    rows = materialize(rows.select(key, "start", "seq", "t", "M"))
    behind = F.col("M") >= F.col("t") + gap_ms + delay_ms
    sessions = rows.groupBy(key, "start").agg(F.max("t").alias("end"), F.count(F.lit(1)).alias("events"), F.count_if(behind).alias("behind"))
    unsure = sessions.where("behind > 0").select(key, "start")
    judged = follow_sessions(rows.join(unsure, [key, "start"]), gap_ms, delay_ms, lateness_ms, key)
    return sessions.join(judged, [key, "start"], "left").select(
        key, "start", "end", "events", F.coalesce("on_time", "events").alias("on_time"),
        F.coalesce("late", F.lit(0)).alias("late"), F.coalesce("dropped", F.lit(0)).alias("dropped"))


def follow_sessions(rows: DataFrame, gap_ms: int, delay_ms: int, lateness_ms: int, key: str) -> DataFrame:
    """The number of on-time, late and dropped events of every session, arrival by arrival.

    Tasks read sorted sessions as a stream and hold only the live spans of one, a few at any time, so a
    session of any length fits in memory.
    """
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, start bigint, on_time bigint, late bigint, dropped bigint"

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session, counts, spans = None, [0, 0, 0], []
        for batch in batches:
            done = []
            for name, start, t, newest in zip(batch[key].tolist(), batch["start"].tolist(), batch["t"].tolist(), batch["M"].tolist(), strict=True):
                if (name, start) != session:
                    if session:
                        done.append((*session, *counts))
                    session, counts, spans = (name, start), [0, 0, 0], []
                spans = [span for span in spans if newest < span[1] + delay_ms + lateness_ms]
                touched = [span for span in spans if span[0] <= t + gap_ms and span[1] >= t]
                first, last = min([t, *(a for a, _ in touched)]), max([t + gap_ms, *(b for _, b in touched)])
                status = (newest >= last + delay_ms) + (newest >= last + delay_ms + lateness_ms)
                counts[status] += 1
                if status < 2:
                    spans = [span for span in spans if span not in touched] + [(first, last)]
            yield pd.DataFrame(done, columns=[key, "start", "on_time", "late", "dropped"])
        if session:
            yield pd.DataFrame([(*session, *counts)], columns=[key, "start", "on_time", "late", "dropped"])

    return rows.repartition(key, "start").sortWithinPartitions(key, "start", "seq").select(key, "start", "t", "M").mapInPandas(follow, schema)
