"""The event JSON codec as Spark column expressions.

An event travels as one JSON object with exactly the keys ``event_id``, ``user_id``,
``event_type`` (non-null strings) and ``event_time`` (ISO-8601 text with ``Z`` or a
``±hh:mm`` zone, or a number of epoch seconds, fraction allowed).  Decoding is done with
``try_parse_json`` into a VARIANT, so every rule is a JVM expression and a bad record never
throws inside the parser: it gets an error reason, and strict jobs turn the first reason into
a job failure with ``raise_error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watermill.functions.timefmt import floor_to_millis, iso_instant

EVENT_FIELDS = ("event_id", "user_id", "event_type", "event_time")
TEXT_FIELDS = ("event_id", "user_id", "event_type")

# Error reasons of a decoded record, in the order they are tested; the first that applies wins.
ERROR_REASONS = (
    "null_value",
    "empty",
    "bad_json",
    "not_object",
    "missing_field",
    "null_field",
    "extra_field",
    "bad_time",
)

# ISO-8601 date-time with seconds, an optional fraction and a mandatory Z or ±hh:mm zone.
_ISO_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Later years fit neither ISO text of four digits nor Python's datetime, so they are no valid time.
_MAX_EPOCH_SECONDS = 253402300799  # 9999-12-31T23:59:59Z


def decode_flagged(df: DataFrame, value: str = "value", keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Decode ``value`` into the four event fields plus ``error``; bad records keep null fields.

    A first projection parses the text into a VARIANT, its key list and a check that nothing
    follows the value; every rule then reads those columns.  Filters on the result stay above the
    parsing, so select the records to decode before calling this.
    """
    keep = list(keep)
    raw = F.col(value)
    # The parser stops after the first value.  As the only element of an array and the only member
    # of an object, a value cannot be followed by anything else.
    listed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit("}")))
    alone = listed.isNotNull() & member.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    parsed = df.select(*keep, raw.alias("_raw"), F.when(alone, F.try_parse_json(raw)).alias("_v"),
                       F.json_object_keys(raw).alias("_keys"))
    v, keys = F.col("_v"), F.col("_keys")
    typed = parsed.select(
        *keep, "_raw", "_v", "_keys", F.schema_of_variant(v).alias("_kind"),
        *[F.schema_of_variant(F.try_variant_get(v, f"$.{f}", "variant")).alias(f"_t_{f}") for f in EVENT_FIELDS],
        F.try_variant_get(v, "$.event_time", "string").alias("_t_text"),
        F.try_variant_get(v, "$.event_time", "decimal(38,9)").alias("_t_num"),
    )
    missing = ~(F.array_contains(keys, F.lit("event_id")) & F.array_contains(keys, F.lit("user_id"))
                & F.array_contains(keys, F.lit("event_type")) & F.array_contains(keys, F.lit("event_time")))
    null_field = F.lit(False)
    for f in TEXT_FIELDS:
        null_field = null_field | (F.col(f"_t_{f}") != F.lit("STRING"))
    null_field = null_field | (F.col("_t_event_time") == F.lit("VOID"))
    extra = F.size(keys) != F.lit(len(EVENT_FIELDS))
    t_type, t_text, t_num = F.col("_t_event_time"), F.col("_t_text"), F.col("_t_num")
    from_text = F.when(t_text.rlike(_ISO_WITH_ZONE), F.try_to_timestamp(t_text))
    num_ok = t_num.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    from_num = F.when(num_ok, F.timestamp_micros(F.floor(t_num * F.lit(1_000_000)).cast("bigint")))
    is_number = t_type.startswith("DECIMAL") | t_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    parsed_time = F.when(t_type == F.lit("STRING"), from_text).when(is_number, from_num)
    rawc = F.col("_raw")
    error = (
        F.when(rawc.isNull(), F.lit("null_value"))
        .when(rawc.rlike(r"(?U)^\s*\z"), F.lit("empty"))
        .when(v.isNull(), F.lit("bad_json"))
        .when(~F.col("_kind").startswith("OBJECT"), F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .when(null_field, F.lit("null_field"))
        .when(extra, F.lit("extra_field"))
        .when(parsed_time.isNull(), F.lit("bad_time"))
    )
    # Spark moves filters below projections and would copy the parsing into every rule that a filter on
    # ``error`` reads.  It leaves them above a column that depends on more than the row.
    settled = F.when(F.spark_partition_id() >= 0, error)
    judged = typed.select(*keep, "_v", settled.alias("error"), parsed_time.alias("_time"))
    ok = F.col("error").isNull()
    fields = [F.when(ok, F.try_variant_get(F.col("_v"), f"$.{f}", "string")).alias(f) for f in TEXT_FIELDS]
    return judged.select(*keep, *fields, F.when(ok, floor_to_millis(F.col("_time"))).alias("event_time"), "error")


def fail_on_error(df: DataFrame, error: str = "error", where: Column | None = None) -> DataFrame:
    """Fail the job on the first row whose ``error`` is set, as a strict decoder does.

    The check is a filter predicate: unlike a projected column it cannot be pruned away, so a
    ``count()`` fails as surely as a ``collect()``.
    """
    msg = F.concat(F.lit("invalid event record: "), F.col(error))
    if where is not None:
        msg = F.concat(msg, F.lit(" at "), where.cast("string"))
    guard = F.coalesce(F.when(F.col(error).isNotNull(), F.raise_error(msg)).cast("boolean"), F.lit(True))
    return df.where(guard).drop(error)


def encode_value(event_id: str = "event_id", user_id: str = "user_id", event_type: str = "event_type",
                 event_time: str = "event_time") -> Column:
    """The producer's JSON text: the four keys in order, no spaces, UTC time ending in ``Z``."""
    return F.to_json(
        F.struct(
            F.col(event_id).alias("event_id"),
            F.col(user_id).alias("user_id"),
            F.col(event_type).alias("event_type"),
            iso_instant(event_time).alias("event_time"),
        )
    )


def encode_events(df: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Turn events into messages: ``msg_key`` is the event id, ``value`` the JSON text."""
    return df.select(*keep, F.col("event_id").alias("msg_key"), encode_value().alias("value"))
