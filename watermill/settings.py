"""Window-job settings and session helpers shared by all modules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Defaults of the window-count job: window size, watermark delay (bounded
# out-of-orderness) and allowed lateness, all in seconds.
DEFAULT_WINDOW_SECONDS = 10
DEFAULT_WATERMARK_SECONDS = 5
DEFAULT_LATENESS_SECONDS = 5


@dataclass(frozen=True)
class WindowSettings:
    """Tumbling window size S, watermark delay O and allowed lateness L, in milliseconds."""

    size_ms: int = DEFAULT_WINDOW_SECONDS * 1000
    delay_ms: int = DEFAULT_WATERMARK_SECONDS * 1000
    lateness_ms: int = DEFAULT_LATENESS_SECONDS * 1000

    @classmethod
    def seconds(cls, size: float = DEFAULT_WINDOW_SECONDS, delay: float = DEFAULT_WATERMARK_SECONDS,
                lateness: float = DEFAULT_LATENESS_SECONDS) -> "WindowSettings":
        return cls(int(round(size * 1000)), int(round(delay * 1000)), int(round(lateness * 1000)))

    def columns(self):
        """S, O, L as literal columns (see ``SettingColumns`` for per-row settings)."""
        from pyspark.sql import functions as F

        return F.lit(self.size_ms), F.lit(self.delay_ms), F.lit(self.lateness_ms)

    def __post_init__(self) -> None:
        if self.size_ms <= 0:
            raise ValueError("window size must be positive")
        if self.delay_ms < 0 or self.lateness_ms < 0:
            raise ValueError("watermark delay and lateness must not be negative")


def use_utc(spark: SparkSession) -> None:
    """All window logic is UTC; pin the session time zone so timestamps render and parse in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: the cluster's ``spark.checkpoint.dir``.

    Jobs that cut lineage, land stream output or keep merge tables write below this folder,
    which must be visible to every executor (HDFS, S3, a shared mount).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder for one run of a job (never reused, never deleted here)."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class SettingColumns:
    """Per-row settings: names of columns holding S, O and L in milliseconds.

    Used when one pass backtests several job settings: each row carries the setting it is
    judged under, and the setting's id is one of the stream keys.
    """

    size_ms: str = "size_ms"
    delay_ms: str = "delay_ms"
    lateness_ms: str = "lateness_ms"

    def columns(self):
        from pyspark.sql import functions as F

        return F.col(self.size_ms), F.col(self.delay_ms), F.col(self.lateness_ms)


def materialize(df):
    """Compute ``df`` once and cut its lineage: a reliable checkpoint in the cluster's checkpoint folder.

    Used where one expensive intermediate (an ordered scan, a decode) feeds several
    consumers; they then read the written rows instead of recomputing the scan, and a lost
    executor costs a re-read, not a recomputation from the source.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint(eager=True)
