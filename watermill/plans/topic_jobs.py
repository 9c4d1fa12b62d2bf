"""Jobs over the raw topic records (``messages``): reading, ordering, decoding and re-encoding.

A record is named by ``(topic, partition, offset)``; rows repeating that name are copies
exported twice and count once.  Redeliveries (same key and value at a later offset) are
separate records and count again.  Arrival order across partitions is ``append_time``, then
``partition``, then ``offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.functions.codec import decode_flagged, encode_value, fail_on_error
from watermill.functions.timefmt import millis
from watermill.operators import lateness as lt
from watermill.operators.scan import Scan, running
from watermill.plans.arrival_jobs import summary_line
from watermill.settings import WindowSettings, materialize, new_run_dir
from watermill.sources.tables import arrivals, messages, table, topic_records, unique_arrivals, unique_messages
from watermill.sources.topic import read_values, write_lines

ARRIVAL_ORDER = ("append_time", "partition", "offset")


def read_topic(spark: SparkSession, folder: str, topic: str = "events") -> DataFrame:
    """Every record of one topic, all partitions, values as text; nothing decoded or checked."""
    df = unique_messages(topic_records(messages(spark, folder, ["topic", "partition", "offset", "value"]), topic))
    return df.select("partition", "offset", "value")


def with_arrival_index(df: DataFrame, keys: tuple[str, ...] | list[str] = (), *, out: str = "arrival",
                       dedupe: bool = True, extra: list[Scan] | None = None, blocks: int | None = None) -> DataFrame:
    """Add the dense 0-based position of each record in arrival order (per ``keys``).

    The position is a running count along ``(append_time, partition, offset)``; copies of one
    record are kept once.  ``extra`` scans (for example the running max of event time) ride
    along in the same pass.
    """
    scans = [Scan("_pos", "_one", "sum"), *(extra or [])]
    ranked = running(df.withColumn("_one", F.lit(1)), list(ARRIVAL_ORDER), scans, keys, dedupe_order=dedupe,
                     blocks=blocks)
    return ranked.withColumn(out, F.col("_pos") - 1).drop("_pos", "_one")


def topic_arrival_order(spark: SparkSession, folder: str, topic: str = "events") -> DataFrame:
    """Each record's position in the one arrival order the window job sees."""
    df = topic_records(messages(spark, folder, ["topic", "partition", "offset", "append_time"]), topic)
    return with_arrival_index(df.drop("topic")).select("partition", "offset", "arrival")


def decoded_records(df: DataFrame, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """Decode ``value`` into the event fields and ``error``, keeping ``keep`` columns."""
    return decode_flagged(df, "value", keep)


def decode_events_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Every record decoded into an event, or null fields and the first error reason."""
    df = unique_messages(messages(spark, folder, ["topic", "partition", "offset", "value"]))
    return decoded_records(df, ["topic", "partition", "offset"])


def decode_events_strict(spark: SparkSession, folder: str, topic: str = "events") -> DataFrame:
    """A topic decoded into typed events; the job fails on the first invalid record."""
    df = unique_messages(topic_records(messages(spark, folder, ["topic", "partition", "offset", "value"]), topic))
    decoded = decoded_records(df, ["partition", "offset"])
    return fail_on_error(decoded, where=F.concat_ws("/", F.lit(topic), F.col("partition"), F.col("offset")))


def decode_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records per topic and error reason, with their share of the topic's records.

    One aggregate by (topic, error) -- valid records form the null-error group -- then the
    topic totals come from a window over that small result.
    """
    from pyspark.sql import Window

    counts = decode_events_flagged(spark, folder).groupBy("topic", "error").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("topic"))
    return (counts.withColumn("share", F.col("records") / total)
            .where(F.col("error").isNotNull()).select("topic", "error", "records", "share"))


def canonicalize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid record re-encoded in the producer's canonical JSON form."""
    df = unique_messages(messages(spark, folder, ["topic", "partition", "offset", "msg_key", "value"]))
    decoded = decoded_records(df, ["topic", "partition", "offset", "msg_key"]).where(F.col("error").isNull())
    return decoded.select("topic", "partition", "offset", "msg_key", encode_value().alias("value"))


def encodable_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals (copies once) with all four event fields present."""
    df = unique_arrivals(arrivals(spark, folder))
    return df.where(F.col("event_id").isNotNull() & F.col("user_id").isNotNull()
                    & F.col("event_type").isNotNull() & F.col("event_time").isNotNull())


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events turned into messages: the event id as key, the producer's JSON text as value."""
    return encodable_arrivals(spark, folder).select("seq", F.col("event_id").alias("msg_key"), encode_value().alias("value"))


def json_lines_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Events written as a folder of JSON-lines files and read back, decoded strictly."""
    target = out_dir or new_run_dir(spark, "json-lines")
    write_lines(encodable_arrivals(spark, folder).select(encode_value().alias("value")), target)
    lines = read_values(spark, target)
    decoded = decoded_records(lines, [])
    return fail_on_error(decoded).select("event_id", "user_id", "event_type", "event_time")


def publish_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish arrivals as keyed records to a topic (``kafka://servers/topic``) or a folder.

    Returns the records written.  A folder is overwritten as a whole, so a retried publish
    leaves exactly one copy of every record.
    """
    from watermill.sources.topic import is_kafka, write_records

    out = target or new_run_dir(spark, "published")
    records = encodable_arrivals(spark, folder).select(
        "seq", F.col("event_id").alias("msg_key"), encode_value().alias("value"))
    if is_kafka(out):
        write_records(records, out)
        return records
    records.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("seq", "msg_key", "value")


def ordered_valid_events(df: DataFrame, keys: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Valid decoded records with ``seq`` (arrival position among them) and ``M`` in one scan."""
    valid = df.where(F.col("error").isNull()).withColumn("t", millis("event_time"))
    return with_arrival_index(valid, keys, out="seq", extra=[Scan("M", "t", "max", inclusive=False)])


def _firing_log(events: DataFrame, st: WindowSettings) -> DataFrame:
    status = materialize(lt.classify(events, st))
    log = lt.firings(status, st)
    causes = status.select(F.col("seq").alias("fired_seq"), F.col("partition").alias("cause_partition"),
                           F.col("offset").alias("cause_offset"))
    out = lt.with_bounds(log.join(causes, "fired_seq")).select(
        "window_start", "window_end", "event_count", "firing", "cause_partition", "cause_offset",
        summary_line().alias("line"))
    # Every firing is logged as one summary line, read from the written log.
    from watermill.sources.console import log_lines

    out = materialize(out)
    log_lines(out)
    return out


def window_count_job(spark: SparkSession, folder: str, topic: str = "events", size_seconds: int = 10,
                     delay_seconds: int = 5, lateness_seconds: int = 5, source: str = "clean_messages") -> DataFrame:
    """The streaming job over a recorded topic: strict decode, windows, watermark, lateness, one row per firing.

    ``source`` names the table of records.  Any invalid record of the topic fails the job before a firing is reported.
    """
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    df = unique_messages(topic_records(table(spark, folder, source, ["topic", *ARRIVAL_ORDER, "value"]), topic))
    decoded = decoded_records(df, list(ARRIVAL_ORDER))
    strict = fail_on_error(decoded, where=F.concat_ws("/", F.col("partition"), F.col("offset"))).withColumn(
        "error", F.lit(None).cast("string"))
    return _firing_log(ordered_valid_events(strict), st)


def quarantine(df: DataFrame) -> DataFrame:
    """Invalid records with their error reason."""
    return df.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "value", "error")


def window_count_job_quarantine(spark: SparkSession, folder: str, topic: str = "events", size_seconds: int = 10,
                                delay_seconds: int = 5, lateness_seconds: int = 5,
                                quarantine_dir: str | None = None) -> DataFrame:
    """The window job with invalid records set aside in a quarantine table instead of failing."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    df = unique_messages(topic_records(messages(spark, folder, ["topic", *ARRIVAL_ORDER, "value"]), topic))
    decoded = materialize(
        decode_flagged(df.withColumn("_value", F.col("value")), "_value", ["topic", *ARRIVAL_ORDER, "value"]))
    quarantine(decoded).write.mode("overwrite").parquet(quarantine_dir or new_run_dir(spark, "quarantine"))
    return _firing_log(ordered_valid_events(decoded.drop("value", "topic")), st)
