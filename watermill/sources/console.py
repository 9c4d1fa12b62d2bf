"""The summary-line sink: every line, untruncated, into the log at INFO.

Lines are written by the executors that hold them (``foreachPartition``), so no line passes
through the driver; in local mode they appear on the console.  A stream can use
``write_summaries`` for Spark's own console sink instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

RESULTS_LOGGER = "window.results"


def log_lines(df: DataFrame, column: str = "line", logger: str = RESULTS_LOGGER) -> None:
    """Write every value of ``column`` as one INFO line of logger ``logger``."""

    def emit(rows):
        log = logging.getLogger(logger)
        if not log.handlers:
            handler = logging.StreamHandler()
            handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(name)s - %(message)s"))
            log.addHandler(handler)
        log.setLevel(logging.INFO)
        for r in rows:
            log.info(r[0])

    df.select(column).foreachPartition(emit)


def write_summaries(stream: DataFrame, checkpoint: str, column: str = "line"):
    """Print a stream's summary lines to the console as they fire (Spark's console sink, untruncated)."""
    return (stream.select(column).writeStream.format("console").option("truncate", False)
            .option("numRows", 1 << 30).option("checkpointLocation", checkpoint).outputMode("append").start())
