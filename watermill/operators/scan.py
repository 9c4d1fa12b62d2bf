"""Running aggregates along a global order, computed in parallel.

``max(x) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)`` without a partition key moves every
row into one task.  Event-time logic needs exactly such scans (the watermark is the largest
event time of all earlier arrivals), so this module computes them the way a parallel prefix
scan does:

1. Cut the order into contiguous blocks at approximate quantiles of the order column
   (one small aggregate; the boundaries, one per block, are the only thing that reaches
   the driver).  Quantile blocks stay balanced when arrivals are bursty.
2. Run the scan inside each block with a window partitioned by the block (one shuffle).
3. Total each block, take an exclusive scan over the small table of block totals and join
   that carry back.  The carry table has one row per block, so its size is set by the
   block count, not by the data.

Optional ``keys`` restart the scan per key (per topic, per run, per user); blocks then cut
every key's order, so a key holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPS = ("max", "min", "sum")


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``out`` = ``op`` of ``value`` over earlier rows (and the row itself if inclusive)."""

    out: str
    value: str
    op: str = "max"
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.op not in _OPS:
            raise ValueError(f"unsupported scan op {self.op!r}; use one of {_OPS}")


def _agg(op: str, col: Column) -> Column:
    return {"max": F.max, "min": F.min, "sum": F.sum}[op](col)


def _combine(op: str, carry: Column, local: Column) -> Column:
    if op == "max":
        return F.greatest(carry, local)
    if op == "min":
        return F.least(carry, local)
    return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))


ROWS_PER_BLOCK_CONF = "spark.watermill.scanRowsPerBlock"
DEFAULT_ROWS_PER_BLOCK = 2_000_000
# Below this many rows per block, spreading over more tasks costs more than it saves.
MIN_ROWS_PER_BLOCK = 10_000
# Up to so many rows one task scans the order faster than a quantile pass would divide it.
ONE_BLOCK_ROWS = 200_000
# Quantile ranges taken from the sketch at most; larger inputs split each range further.
MAX_RANGES = 4_096


def shuffle_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def rows_per_block(df: DataFrame) -> int:
    """Target rows per block (``spark.watermill.scanRowsPerBlock``)."""
    return max(1, int(df.sparkSession.conf.get(ROWS_PER_BLOCK_CONF, str(DEFAULT_ROWS_PER_BLOCK))))


def blocks_for(df: DataFrame, rows: int) -> int | None:
    """Block count for an input of known size: one block when it is small, else let the scan decide."""
    return 1 if rows <= min(rows_per_block(df), ONE_BLOCK_ROWS) else None


@dataclass(frozen=True)
class Cuts:
    """Block boundaries along an order: quantile cut points, each range split ``split`` ways evenly.

    ``low`` and ``high`` are the smallest and largest value, the outer ends of the outermost ranges.
    """

    points: tuple[float, ...] = ()
    split: int = 1
    low: float = 0.0
    high: float = 0.0

    @property
    def blocks(self) -> int:
        return (len(self.points) + 1) * self.split

    def negated(self) -> "Cuts":
        """The same boundaries for the order reversed (``-x``)."""
        return Cuts(tuple(sorted(-p for p in self.points)), self.split, -self.high, -self.low)


def cut_points(df: DataFrame, order: str, blocks: int | None = None) -> Cuts:
    """Block boundaries along ``order`` from one aggregate pass (row count and approximate quantiles).

    The wanted block count is the row count over the target rows per block, and at least one
    per shuffle partition once there are enough rows; ``blocks`` fixes it.  The sketch yields
    up to four quantile ranges per shuffle partition (at most ``MAX_RANGES``), which keeps it
    small; beyond that every range is cut into equal-width parts, so a 100-TB input still gets
    blocks of a few million rows.
    Callers that scan several inputs over one domain (event time, say) compute this once.
    """
    if blocks == 1:
        return Cuts()
    # A few quantile ranges per shuffle partition: a cluster sized for more data gets a finer sketch.
    ranges = min(blocks or 4 * shuffle_partitions(df), MAX_RANGES)
    probs = [i / ranges for i in range(1, ranges)]
    accuracy = max(10_000, 10 * ranges)
    row = df.select(F.count(F.lit(1)).alias("n"), F.percentile_approx(F.col(order), probs, accuracy).alias("q"),
                    F.min(F.col(order).cast("double")).alias("low"), F.max(F.col(order).cast("double")).alias("high")).first()
    rows = int(row["n"])
    wanted = blocks or max(-(-rows // rows_per_block(df)), min(shuffle_partitions(df), rows // MIN_ROWS_PER_BLOCK))
    if wanted <= 1 or not row["q"]:
        return Cuts()
    used = min(wanted, ranges)
    qs = row["q"]
    picked = [qs[int(round(k * ranges / used)) - 1] for k in range(1, used)]
    points = tuple(sorted({float(v) for v in picked if v is not None}))
    return Cuts(points, max(1, -(-wanted // (len(points) + 1))), row["low"], row["high"])


def block_column(df: DataFrame, order: str, blocks: int | None = None, *,
                 block_col: str = "_block", cuts: Cuts | None = None) -> tuple[DataFrame, int]:
    """Add ``block_col``, a block id that never decreases along ``order``; returns the frame and block count.

    The boundaries are ``cuts`` when given, else ``cut_points`` of this input.  The id is the
    quantile range (a binary search in the JVM) times ``split`` plus the equal-width part
    within the range.
    """
    from pyspark.ml.feature import Bucketizer

    if cuts is None:
        cuts = cut_points(df, order, blocks)
    if not cuts.points:
        return df.withColumn(block_col, F.lit(0)), 1
    splits = [float("-inf"), *cuts.points, float("inf")]
    tmp = f"{block_col}_x"
    x = F.col(tmp)
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=f"{block_col}_r", handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(order).cast("double")))
    rng = F.col(f"{block_col}_r").cast("int")
    if cuts.split > 1:
        # Range i spans [bounds[i], bounds[i + 1]); split it into equal parts.
        bounds = F.array(*[F.lit(v) for v in (cuts.low, *cuts.points, cuts.high)])
        lo, hi = F.get(bounds, rng), F.get(bounds, rng + 1)
        part = F.floor(F.coalesce(F.try_divide(x - lo, hi - lo), F.lit(0.0)) * cuts.split).cast("int")
        block = rng * cuts.split + F.least(F.greatest(part, F.lit(0)), F.lit(cuts.split - 1))
    else:
        block = rng
    out = bucketed.withColumn(block_col, block).drop(tmp, f"{block_col}_r")
    return out, cuts.blocks


def join_keyed(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null equal to null: null keys name a group like any other."""
    right = right.withColumnsRenamed({c: f"_key_{i}" for i, c in enumerate(keys)})
    same = F.lit(True)
    for i, c in enumerate(keys):
        same = same & F.col(c).eqNullSafe(F.col(f"_key_{i}"))
    return left.join(right, same, how).drop(*[f"_key_{i}" for i in range(len(keys))])


def running(
    df: DataFrame,
    order: str | list[str] | tuple[str, ...],
    scans: list[Scan],
    keys: tuple[str, ...] | list[str] = (),
    *,
    blocks: int | None = None,
    dedupe_order: bool = False,
    peers: bool = False,
    cuts: Cuts | None = None,
) -> DataFrame:
    """Add running aggregates along ``order`` (ascending), restarted per ``keys``.

    ``order`` is one column or several (compared left to right); the first must be numeric
    or a timestamp, since blocks are cut on it.  Rows that tie on the whole order are scanned
    in an arbitrary order, so callers make the order unique where ties matter.  With
    ``dedupe_order`` rows that repeat the whole order within a key are treated as copies of
    one row and kept once.  ``cuts`` are block boundaries along the first order column computed
    elsewhere (see ``cut_points``).  With ``peers`` (single order column only) inclusive scans also
    take every row tied with the current one, like SQL's default RANGE frame.
    """
    keys = list(keys)
    order_cols = [order] if isinstance(order, str) else list(order)
    blk = "_block"
    lead = order_cols[0]
    if dict(df.dtypes)[lead].startswith("timestamp"):
        df = df.withColumn("_lead_order", F.unix_micros(F.col(lead)))
        lead = "_lead_order"
    base, nblocks = block_column(df, lead, blocks, block_col=blk, cuts=cuts)
    if lead == "_lead_order":
        base = base.drop(lead)
    data = base
    part = [*keys, blk]
    w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order_cols])
    if dedupe_order:
        same = F.lit(True)
        prevs = {"_has_prev": F.lag(F.lit(1)).over(w)}
        for i, c in enumerate(order_cols):
            prevs[f"_prev_{i}"] = F.lag(c).over(w)
            same = same & F.col(f"_prev_{i}").eqNullSafe(F.col(c))
        data = data.withColumns(prevs)
        data = data.where(F.col("_has_prev").isNull() | ~same).drop(*prevs)

    if peers and len(order_cols) != 1:
        raise ValueError("peers needs a single order column")
    upto = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers
            else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {}
    for s in scans:
        local_cols[f"_loc_{s.out}"] = _agg(s.op, F.col(s.value)).over(upto if s.inclusive else before)
    scanned = data.withColumns(local_cols)
    if nblocks == 1:
        # One block holds the whole order: the local scan is the answer, no carry needed.
        out_cols = {s.out: F.col(f"_loc_{s.out}") for s in scans}
        if any(s.op == "sum" for s in scans):
            out_cols.update({s.out: F.coalesce(F.col(f"_loc_{s.out}"), F.lit(0)) for s in scans if s.op == "sum"})
        return scanned.withColumns(out_cols).drop(blk, *[f"_loc_{s.out}" for s in scans])

    # Copies change sums but not extremes: max/min totals come straight from the blocked
    # input, partially aggregated before the shuffle.
    needs_dedupe = dedupe_order and any(s.op == "sum" for s in scans)
    totals = (data if needs_dedupe else base).groupBy(*part).agg(*[_agg(s.op, F.col(s.value)).alias(f"_tot_{s.out}") for s in scans])
    carry_w = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *part, *[_agg(s.op, F.col(f"_tot_{s.out}")).over(carry_w).alias(f"_car_{s.out}") for s in scans]
    )
    joined = join_keyed(scanned, carries, part)
    out_cols = {s.out: _combine(s.op, F.col(f"_car_{s.out}"), F.col(f"_loc_{s.out}")) for s in scans}
    drop = [blk, *[f"_loc_{s.out}" for s in scans], *[f"_car_{s.out}" for s in scans]]
    return joined.withColumns(out_cols).drop(*drop)
