"""Decoding and encoding of the sensors' JSON payload.

A payload is valid when it is one JSON object whose member ``monitor_id`` is a
non-empty JSON string and whose member ``speed`` is a JSON string or number
whose text, after trimming spaces, is an optional minus sign and decimal
digits within the 32-bit signed range. Parsing uses Spark's variant type, so
member order, extra members and white space do not matter, and the JSON type
of each member can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection reasons, in the order they are tested.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NO_MONITOR = "no_monitor"
NO_SPEED = "no_speed"
BAD_SPEED = "bad_speed"
REASONS = (NULL_VALUE, NOT_JSON, NO_MONITOR, NO_SPEED, BAD_SPEED)

_OBJECT_TEXT = r"^[ \t\r\n]*\{(?s:.*)\}[ \t\r\n]*\z"
_END = "end of payload"  # parsed behind the payload, so that text after the object is noticed
# The usual layout: only the two members, in this order, without escapes, and a speed that fits into 32 bits.
_PLAIN_TEXT = (r'^[ \t\r\n]*+\{[ \t\r\n]*+"monitor_id"[ \t\r\n]*+:[ \t\r\n]*+"[^"\\\x00-\x1F]{1,200}+"[ \t\r\n]*+,[ \t\r\n]*+"speed"'
               r'[ \t\r\n]*+:[ \t\r\n]*+(?:"-?[0-9]{1,9}"|-?(?:0|[1-9][0-9]{0,8}))[ \t\r\n]*+\}[ \t\r\n]*+\z')
_INTEGER_TEXT = r"^-?[0-9]+\z"


def _plain_members(value: Column) -> tuple[Column, Column]:
    """Monitor and speed of a payload in the usual layout, cut out between its quotes and colons."""
    place = lambda mark, start: F.call_function("locate", F.lit(mark), value, start)
    first = place('"', place(":", F.lit(1))) + 1
    last = place('"', first)
    speed = F.btrim(F.substr(value, place(":", last) + 1), F.lit(' \t\r\n"}'))
    return F.substr(value, first, last - first), speed.try_cast("int")


def decode(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``df`` plus monitor_id, speed and reason (null for a valid payload).

    Payloads in the usual layout are recognised by one pattern and cut at their
    quotes and colons; a full JSON parse costs several times as much and is kept
    for all others. The pattern's result, the parsed variant and its members are
    each produced by a one-element ``explode``: Catalyst keeps later filters on
    ``reason`` above these generators instead of rewriting them in terms of the
    raw text, which would parse it again.
    """
    value = F.col(value_col)
    once = lambda column: F.explode(F.array(column))
    document = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))
    plain = F.col("_plain")
    parsed = (df.withColumn("_plain", once(F.coalesce(value.rlike(_PLAIN_TEXT), F.lit(False))))
              .withColumn("_doc", once(F.when(~plain, document))))
    member = lambda name, kind: F.try_variant_get("_doc", f"$[0].{name}", kind)
    found = parsed.withColumn("_found", once(F.when(~plain, F.struct(
        ((F.try_variant_get("_doc", "$[1]", "string") == _END)
         & F.try_variant_get("_doc", "$[2]", "variant").isNull() & value.rlike(_OBJECT_TEXT)).alias("is_object"),
        F.schema_of_variant(member("monitor_id", "variant")).alias("monitor_type"),
        member("monitor_id", "string").alias("monitor"),
        F.schema_of_variant(member("speed", "variant")).alias("speed_type"),
        F.trim(member("speed", "string")).alias("speed_text"),
    )))).drop("_doc")
    plain_monitor, plain_speed = _plain_members(value)
    text = F.col("_found.speed_text")
    speed = F.when(F.col("_found.speed_type").isin("STRING", "BIGINT") & text.rlike(_INTEGER_TEXT), text.try_cast("int"))
    monitor_ok = (F.col("_found.monitor_type") == F.lit("STRING")) & (F.length("_found.monitor") > 0)
    reason = (F.when(plain, F.lit(None))
              .when(value.isNull(), F.lit(NULL_VALUE))
              .when(~F.coalesce(F.col("_found.is_object"), F.lit(False)), F.lit(NOT_JSON))
              .when(~F.coalesce(monitor_ok, F.lit(False)), F.lit(NO_MONITOR))
              .when(text.isNull(), F.lit(NO_SPEED))
              .when(F.col("_speed").isNull(), F.lit(BAD_SPEED)))
    judged = found.withColumn("_speed", once(F.when(plain, plain_speed).otherwise(speed))).withColumn("reason", reason)
    return (judged
            .withColumn("monitor_id", F.when(F.col("reason").isNull(), F.when(plain, plain_monitor).otherwise(F.col("_found.monitor"))))
            .withColumn("speed", F.when(F.col("reason").isNull(), F.col("_speed")))
            .drop("_plain", "_found", "_speed"))


def padded_speed(speed: Column) -> Column:
    """Speed text zero-padded to three digits; a minus sign goes in front."""
    magnitude = F.format_string("%03d", F.abs(speed.cast("long")))
    return F.when(speed < 0, F.concat(F.lit("-"), magnitude)).otherwise(magnitude)


def encode(monitor_id: Column, speed: Column) -> Column:
    """Canonical payload {"monitor_id":"...","speed":"038"} without spaces.

    ``to_json`` escapes only what JSON requires, so other Unicode stays as is.
    """
    return F.to_json(F.struct(monitor_id.alias("monitor_id"), padded_speed(speed).alias("speed")))
