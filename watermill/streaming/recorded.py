"""Following recorded history as a stream, with positions in arrival order as the stream's offsets.

The history stays where it is.  It is divided into ranges of its arrival order, and the stream itself
only counts them: every micro-batch reads the rows of its range from the table.  What a checkpoint
remembers is therefore a place in the arrival order, whatever files hold the rows and whenever those
were written, and rows that arrive later continue the stream where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.streaming.batches import BatchStore, run_until_caught_up

ROWS_PER_BATCH_CONF = "spark.watermill.rowsPerMicroBatch"
DEFAULT_ROWS_PER_BATCH = 20_000_000
RANGES = "arrival_ranges"

EachBatch = Callable[[DataFrame, int], None]


def _bounds(history: DataFrame, place: Column, from_number: Callable[[int], Column], store: BatchStore, steps: int) -> list[int]:
    """The bounds of all ranges, each from one bound up to the next.

    They are kept with the stream's output, so a restart finds the same ones; rows behind the last
    bound get ranges of their own.
    """
    spark = history.sparkSession
    known = (store.position_before(spark, RANGES, 1 << 31) or {"bounds": []})["bounds"]
    new = history.where(place >= from_number(known[-1])) if known else history
    number = F.unix_micros(place) if history.select(place).dtypes[0][1].startswith("timestamp") else place
    shares = ", ".join(f"{i / 1000}D" for i in range(1, 1000))
    size = new.select(number.alias("place")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("place").alias("low"), F.max("place").alias("high"),
        F.expr(f"percentile_approx(place, array({shares}), 10000)").alias("cuts")).first()
    if size["rows"]:
        per_batch = int(spark.conf.get(ROWS_PER_BATCH_CONF, str(DEFAULT_ROWS_PER_BATCH)))
        parts = min(1000, max(steps, -(-size["rows"] // per_batch)))
        cuts = {size["cuts"][round(1000 * i / parts) - 1] for i in range(1, parts)}
        first = known or [size["low"]]
        known = first + sorted(cut for cut in cuts if first[-1] < cut) + [size["high"] + 1]
        store.write_position(spark, RANGES, len(known), {"bounds": known})
    return known


def follow_history(history: DataFrame, order: str, work: str, each_batch: EachBatch, steps: int = 4) -> None:
    """Hand ``history`` to ``each_batch`` in at least ``steps`` micro-batches along column ``order``, until it has caught up.

    ``order`` is a whole number or a time that is never null and rises with arrival; rows that are equal
    in it come together.  Filters on it reach the scan, so a table landed in arrival order is read once.
    A new run with the same ``work`` folder goes on behind the last micro-batch that was finished.
    """
    spark = history.sparkSession
    place = F.col(order)
    is_time = dict(history.dtypes)[order].startswith("timestamp")

    def from_number(bound: int) -> Column:
        return F.timestamp_micros(F.lit(bound)) if is_time else F.lit(bound)

    bounds = _bounds(history, place, from_number, BatchStore(f"{work}/source"), steps)

    ahead = []

    def read_range(_: DataFrame, batch_id: int) -> None:
        if batch_id + 1 >= len(bounds):
            ahead.append(batch_id)
            raise EOFError("the history has no further range yet")
        each_batch(history.where((place >= from_number(bounds[batch_id])) & (place < from_number(bounds[batch_id + 1]))), batch_id)

    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    while _finished(spark, f"{work}/checkpoint") + 1 < len(bounds):
        # The clock ticks once in each run, and once more after a micro-batch that a stop had cut short.  A tick
        # without a range stays unfinished, for the rows to come.
        try:
            run_until_caught_up(clock.writeStream.foreachBatch(read_range), f"{work}/checkpoint")
        except StreamingQueryException:
            if not ahead:
                raise


def _finished(spark: SparkSession, checkpoint: str) -> int:
    """How many micro-batches the stream of this checkpoint has finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return max((int(name) + 1 for name in names if name.isdigit()), default=0)


def follow(history: DataFrame, order: str, work: str, each_batch: EachBatch, source: DataFrame | None = None, steps: int = 4) -> None:
    """Hand a stream to ``each_batch`` until it has caught up: ``source``, or else the recorded ``history``."""
    if source is None:
        follow_history(history, order, work, each_batch, steps)
    else:
        run_until_caught_up(source.writeStream.foreachBatch(each_batch), f"{work}/checkpoint")
