"""Approximate quantiles over the events of exactly the last ``span`` of event time, for every event.

Time is cut into buckets of one span, so a frame is the end of one bucket and the start of the next.
Sketches of the starts and ends are built once and merged along the order.  Bounds are rounded to
places with few leading bits: the longer a start or end, the coarser its places.  A bucket of any size
has only a few thousand of them, so what one task merges stays small however dense the events are, and a
frame is answered from two sketches that leave out at most 1/256 of it and hold nothing from outside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watermill.operators.scan import Scan, join_keyed, running
from watermill.operators.trailing import THIRTY_MINUTES_MS
from watermill.settings import materialize

# Ranks of a KLL sketch of this size are off by about 0.2 % of the frame; smaller frames are exact.
SKETCH_SIZE = 1600
# Leading bits that a place keeps.
PLACE_BITS = 9


def _place_below(count: Column) -> Column:
    """The largest place that is not above ``count``."""
    spare = F.greatest(F.length(F.bin(count)) - PLACE_BITS, F.lit(0))
    return count - count % F.call_function("shiftleft", F.lit(1).cast("bigint"), spare)


def _place_above(count: Column) -> Column:
    """The smallest place that is not below ``count``."""
    spare = F.greatest(F.length(F.bin(count)) - PLACE_BITS, F.lit(0))
    step = F.call_function("shiftleft", F.lit(1).cast("bigint"), spare)
    return count + F.pmod(-count, step)


def trailing_quantiles(df: DataFrame, value: str, probabilities: tuple[float, ...] | list[float],
                       span_ms: int = THIRTY_MINUTES_MS, *, keys: tuple[str, ...] | list[str] = (),
                       blocks: int | None = None) -> DataFrame:
    """Per ``keys`` and distinct ``t``: ``trailing_count`` and ``trailing_quantiles`` of ``value`` over ``(t - span, t]``.

    ``value`` is a whole number.  Each quantile is a value of the frame whose rank is off by less than 1 %
    of the frame's rows.  Rows without time or value take no part; repeated rows count each; null keys
    form a group like any other.
    """
    keys = list(keys)
    t, span = F.col("t"), F.lit(span_ms)
    bucket = t - F.pmod(t, span)
    rows = df.where(t.isNotNull() & F.col(value).isNotNull()).select(
        *keys, "t", bucket.alias("_bucket"), t.alias("_k"), F.lit(0).alias("_probe"), F.lit(1).alias("_one"),
        F.col(value).cast("bigint").alias("_value"))
    probes = rows.select(*keys, "t").distinct().select(
        *keys, "t", (bucket - span).alias("_bucket"), (t - span).alias("_k"), F.lit(1).alias("_probe"), F.lit(0).alias("_one"),
        F.lit(None).cast("bigint").alias("_value"))
    # A row's rank in its bucket; a probe's is the number of rows that its frame has left behind.
    ranked = materialize(running(rows.unionByName(probes), ["_k", "_probe"], [Scan("_rank", "_one", "sum")],
                                 [*keys, "_bucket"], blocks=blocks))
    data = ranked.where("_probe = 0")
    sizes = data.groupBy(*keys, "_bucket").agg(F.max("_rank").alias("_size"))

    sides = join_keyed(data, sizes, [*keys, "_bucket"]).select(*keys, "_bucket", "_value", F.explode(F.array(
        F.struct(F.lit("start").alias("side"), _place_above(F.col("_rank")).alias("place")),
        F.struct(F.lit("end").alias("side"), _place_above(F.col("_size") - F.col("_rank") + 1).alias("place")))).alias("_at"))
    pieces = sides.groupBy(*keys, "_bucket", F.col("_at.side").alias("_side"), F.col("_at.place").alias("_place")).agg(
        F.kll_sketch_agg_bigint("_value", SKETCH_SIZE).alias("_piece"))
    so_far = Window.partitionBy(*keys, "_bucket", "_side").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    sketches = materialize(pieces.select(
        *keys, "_bucket", "_side", "_place", F.kll_merge_agg_bigint("_piece", SKETCH_SIZE).over(so_far).alias("_sketch")))

    frames = ranked.groupBy(*keys, "t").agg(F.max(F.when(F.col("_probe") == 0, F.col("_rank"))).alias("_start"),
                                            F.max(F.when(F.col("_probe") == 1, F.col("_rank"))).alias("_left"))
    frames = join_keyed(frames.withColumn("_bucket", bucket - span), sizes, [*keys, "_bucket"])
    end = F.coalesce(F.col("_size"), F.lit(0)) - F.col("_left")
    frames = frames.select(*keys, "t", bucket.alias("_bucket"), (F.col("_start") + end).cast("bigint").alias("trailing_count"),
                           _place_below(F.col("_start")).alias("_start"), _place_below(end).alias("_end"))
    # Frames with the same two places share one answer.
    bounds = [*keys, "_bucket", "_start", "_end"]
    starts = sketches.where("_side = 'start'").select(*keys, "_bucket", F.col("_place").alias("_start"), F.col("_sketch").alias("_first"))
    ends = sketches.where("_side = 'end'").select(
        *keys, (F.col("_bucket") + span).alias("_bucket"), F.col("_place").alias("_end"), F.col("_sketch").alias("_second"))
    both = join_keyed(join_keyed(frames.select(*bounds).distinct(), starts, [*keys, "_bucket", "_start"]), ends, [*keys, "_bucket", "_end"])
    whole = F.when(F.col("_second").isNull(), F.col("_first")).otherwise(F.kll_sketch_merge_bigint("_first", "_second"))
    ranks = F.array(*[F.lit(float(p)) for p in probabilities])
    answers = both.select(*bounds, F.kll_sketch_get_quantile_bigint(whole, ranks).alias("trailing_quantiles"))
    return join_keyed(frames, answers, bounds).select(*keys, "t", "trailing_count", "trailing_quantiles")
