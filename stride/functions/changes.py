"""Decoding and classifying change records of the activity table.

A change record carries a JSON envelope ``{"payload": {"before", "after",
"source", "op", "ts_ms"}}`` in its binary value. Decoding is pure column
work: a strict parse decides whether the value is a UTF-8 JSON object and
``after`` an object, ``from_json`` extracts the envelope, and the raw
``after`` object is parsed twice, once typed and once with the employee id
as text, which tells a JSON integer from a quoted or fractional one.

Each record gets one status, first match wins:

* ``tombstone``  the value is null
* ``malformed``  not UTF-8 JSON with an object at top level, or an
  ``after.id_salarie`` that is present, non-null and not a JSON integer
* ``ignored``    no payload object, or an operation other than ``c``
* ``incomplete`` ``after`` missing or null, no employee id or sport, or a
  non-zero distance without a duration
* ``created``    everything else: an activity insert to notify
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stride.functions.json import is_object, is_one_value, parsed_json
from stride.rules import DEFAULT_RULES, SchemeRules

TOMBSTONE, MALFORMED, IGNORED, INCOMPLETE, CREATED = (
    "tombstone", "malformed", "ignored", "incomplete", "created")
BAD_STATUSES = (TOMBSTONE, MALFORMED, INCOMPLETE)

# Envelope fields that are read; before and after stay raw JSON text here.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
    ])),
])

# Row image of the activity table inside the envelope, with its wire names.
ROW_IMAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_salarie", T.LongType()),
    T.StructField("date_debut", T.LongType()),
    T.StructField("sport_type", T.StringType()),
    T.StructField("distance_m", T.IntegerType()),
    T.StructField("temps_ecoule_s", T.IntegerType()),
    T.StructField("commentaire", T.StringType()),
])

_EMPLOYEE_ID_AS_TEXT = T.StructType([T.StructField("id_salarie", T.StringType())])


def micros_to_wall_clock(micros: Column) -> Column:
    """Microseconds since 1970-01-01 as a zone-less wall-clock timestamp."""
    return F.timestamp_add("MICROSECOND", micros,
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def decode_changes(raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Change records of the activity topic with their status and decoded fields.

    Keeps ``topic``, ``partition``, ``offset``, ``timestamp``, ``key`` and
    ``value`` and adds ``status``, ``op``, ``ts_ms``, ``before_id`` and the
    typed row image (``activity_id``, ``employee_id``, ``date_debut``,
    ``sport``, ``distance_m``, ``duration_s``, ``comment``). Works on batch
    and streaming DataFrames alike.
    """
    text = F.col("value").cast("string")
    envelope = F.from_json(text, ENVELOPE_SCHEMA)
    records = raw.filter(F.col("topic") == F.lit(rules.activity_topic))
    decoded = (
        records
        .withColumn("_json", F.when(F.is_valid_utf8(text), parsed_json(text)))
        .select(
            "topic", "partition", "offset", "timestamp", "key", "value",
            (is_one_value(F.col("_json"), text) & is_object(F.col("_json"))).alias("_is_object"),
            is_object(F.col("_json"), ".payload.after").alias("_after_is_object"),
            envelope.getField("payload").alias("_payload"),
        )
        .withColumn("_after_raw", F.when(F.col("_after_is_object"), F.col("_payload.after")))
        .withColumn("_after", F.from_json("_after_raw", ROW_IMAGE_SCHEMA))
        .withColumn("_id_text", F.from_json("_after_raw", _EMPLOYEE_ID_AS_TEXT).getField("id_salarie"))
        .withColumn("_before", F.from_json("_payload.before", ROW_IMAGE_SCHEMA))
    )
    after = F.col("_after")
    op = F.col("_payload.op")
    distance = after.getField("distance_m")
    status = (
        F.when(F.col("value").isNull(), F.lit(TOMBSTONE))
        .when(~F.col("_is_object")
              | (F.col("_id_text").isNotNull() & after.getField("id_salarie").isNull()),
              F.lit(MALFORMED))
        .when(F.col("_payload").isNull() | op.isNull() | (op != "c"), F.lit(IGNORED))
        .when(after.isNull()
              | after.getField("id_salarie").isNull()
              | after.getField("sport_type").isNull()
              | (distance.isNotNull() & (distance != 0)
                 & after.getField("temps_ecoule_s").isNull()),
              F.lit(INCOMPLETE))
        .otherwise(F.lit(CREATED))
    )
    payload_ok = F.col("_is_object") & F.col("value").isNotNull()
    record = F.struct(
        "topic", "partition", "offset", "timestamp", "key", "value",
        status.alias("status"),
        F.when(payload_ok, op).alias("op"),
        F.when(payload_ok, F.col("_payload.ts_ms")).alias("ts_ms"),
        F.col("_before.id").alias("before_id"),
        after.getField("id").alias("activity_id"),
        after.getField("id_salarie").alias("employee_id"),
        after.getField("date_debut").alias("date_debut"),
        after.getField("sport_type").alias("sport"),
        distance.alias("distance_m"),
        after.getField("temps_ecoule_s").alias("duration_s"),
        after.getField("commentaire").alias("comment"),
        F.col("_payload.after").isNotNull().alias("has_after"),
    )
    # The decoded record leaves through a one-row generator: filters on its
    # fields (status, op, ...) then stay above it instead of being pushed
    # into the projection, where each condition would parse the JSON again.
    return decoded.select(F.inline(F.array(record)))
