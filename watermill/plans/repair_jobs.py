"""Bringing quarantined records back to their topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.functions.codec import EVENT_FIELDS, decode_flagged, encode_value
from watermill.settings import materialize, new_run_dir
from watermill.sources.tables import MESSAGE_KEY, messages, unique_messages
from watermill.sources.topic import is_kafka, write_records
from watermill.streaming.batches import BatchStore

MENDABLE = ("extra_field", "bad_time")
TIME_WITHOUT_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
OUTBOX, QUARANTINE, SENT = "outbox", "quarantine", "sent"


def mended_value(value: str) -> Column:
    """A record's JSON text with the four event fields alone and, where its time names no zone, in UTC."""
    parsed = F.try_parse_json(F.col(value))
    time = F.try_variant_get(parsed, "$.event_time", "variant")
    text = F.try_variant_get(parsed, "$.event_time", "string")
    in_utc = F.try_parse_json(F.concat(F.lit('"'), text, F.lit('Z"')))
    no_zone = (F.schema_of_variant(time) == "STRING") & text.rlike(TIME_WITHOUT_ZONE)
    fields = {name: F.try_variant_get(parsed, f"$.{name}", "variant") for name in EVENT_FIELDS}
    fields["event_time"] = F.when(no_zone, in_utc).otherwise(time)
    return F.to_json(F.struct(*[field.alias(name) for name, field in fields.items()]))


def repair_records(invalid: DataFrame) -> DataFrame:
    """Mend invalid records (``topic``, ``partition``, ``offset``, ``value``, ``error``) whose event is complete.

    Adds ``repaired``, and for repaired records ``msg_key`` and the event's JSON text as ``mended``, else null.
    """
    tried = invalid.withColumn("_mended", F.when(F.col("error").isin(*MENDABLE), mended_value("value")))
    kept = [*MESSAGE_KEY, "value", "reason"]
    decoded = decode_flagged(tried.withColumnRenamed("error", "reason"), "_mended", kept)
    valid = F.col("error").isNull()
    return decoded.select(*MESSAGE_KEY, "value", F.col("reason").alias("error"), valid.alias("repaired"),
                          F.when(valid, F.col("event_id")).alias("msg_key"), F.when(valid, encode_value()).alias("mended"))


def publish_new(repaired: DataFrame, store: BatchStore, target: str) -> None:
    """Publish the records of ``repaired`` that no earlier run has published.

    A run's records are written to an outbox before they are sent, and count as published once all are.
    A run that was stopped is made up for by the next one, which replaces its outbox and its folder of the
    target.  Kafka keeps what a stopped run had sent, so there those records may come twice.
    """
    spark = repaired.sparkSession
    number = (store.position_before(spark, SENT, 1 << 31) or {"runs": 0})["runs"]
    if number:
        earlier = spark.read.parquet(*[store.path(OUTBOX, run) for run in range(number)])
        repaired = repaired.join(earlier.select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti")
    store.write(repaired, OUTBOX, number)
    outbox = spark.read.schema(repaired.schema).parquet(store.path(OUTBOX, number))
    write_records(outbox, target if is_kafka(target) else f"{target}/run={number}", topic="topic")
    store.write_position(spark, SENT, number, {"runs": number + 1})


def repair_quarantine_job(spark: SparkSession, folder: str, work: str | None = None, target: str | None = None) -> DataFrame:
    """Mend the invalid records of all topics, publish those that are valid then, and keep the rest in quarantine.

    Keys that no event has are removed, and a time without a zone is read as UTC.  ``target`` is
    ``kafka://servers`` or a folder that stands for the topics.  Runs that share a ``work`` folder publish
    every record once.  Returns each invalid record with what became of it.
    """
    work = work or new_run_dir(spark, "repair")
    records = unique_messages(messages(spark, folder, [*MESSAGE_KEY, "value"])).withColumn("_value", F.col("value"))
    invalid = materialize(decode_flagged(records, "_value", [*MESSAGE_KEY, "value"]).where("error is not null")
                          .select(*MESSAGE_KEY, "value", "error"))
    judged = materialize(repair_records(invalid))
    store = BatchStore(f"{work}/out")
    store.write(judged.where("not repaired").select(*MESSAGE_KEY, "value", "error"), QUARANTINE, 0)
    publish_new(judged.where("repaired").select(*MESSAGE_KEY, "msg_key", F.col("mended").alias("value")), store, target or f"{work}/topics")
    return judged.select(*MESSAGE_KEY, "error", "repaired", "msg_key", F.col("mended").alias("value"))
