"""Batch views of the activity table's change stream.

Every function takes the raw records (``topic, partition, offset,
timestamp, key, value``) and works the same on a streaming DataFrame
unless it aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stride.functions.changes import BAD_STATUSES, CREATED, decode_changes, micros_to_wall_clock
from stride.operators.notifications import attach_names, employee_directory, with_notification_text
from stride.functions.text import webhook_payload
from stride.rules import DEFAULT_RULES, SchemeRules

EVENT_FIELDS = ("employee_id", "sport", "distance_m", "duration_s", "comment")
MIRROR_SCHEMA = ("activity_id long, version struct<ts_ms: long, timestamp: timestamp, partition: int, offset: long>,"
                 " deleted boolean, employee_id long, started_at timestamp_ntz, sport string, distance_m int,"
                 " duration_s int, comment string")
MIRROR_COLUMNS = ("activity_id", "employee_id", "started_at", "sport", "distance_m", "duration_s", "comment")


def decoded_change_events(raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Every record of the activity topic with its status; fields only when created."""
    decoded = decode_changes(raw, rules)
    created = F.col("status") == CREATED
    fields = [F.when(created, F.col(c)).alias(c) for c in EVENT_FIELDS]
    return decoded.select("partition", "offset", "status", "op", *fields)


def created_events(raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Decoded records whose status is ``created`` (re-deliveries included)."""
    return decode_changes(raw, rules).filter(F.col("status") == CREATED)


def created_activity_events(raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Created records with their five notified fields."""
    return created_events(raw, rules).select("partition", "offset", *EVENT_FIELDS)


def change_dead_letters(raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Bad records with their raw bytes and reason, isolated so the stream carries on."""
    decoded = decode_changes(raw, rules)
    return decoded.filter(F.col("status").isin(*BAD_STATUSES)) \
        .select("partition", "offset", "value", F.col("status").alias("reason"))


def change_event_status_counts(raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Records of the activity topic per status."""
    return decode_changes(raw, rules).groupBy("status").agg(F.count(F.lit(1)).alias("records"))


def named_change_events(raw: DataFrame, employees: DataFrame,
                        rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Created records with the employee's display name or the unknown-employee label."""
    named = attach_names(created_events(raw, rules), employee_directory(employees))
    return named.select("partition", "offset", "employee_id", "display_name")


def change_notifications_outbox(raw: DataFrame, employees: DataFrame,
                                rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Outbox rows keyed by the full record identity (topic, partition, offset)."""
    named = attach_names(created_events(raw, rules), employee_directory(employees))
    return with_notification_text(named).select(
        "topic", "partition", "offset", "employee_id", "text", webhook_payload(F.col("text")).alias("payload"))


def change_notifications(raw: DataFrame, employees: DataFrame,
                         rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Outbox rows: one message and webhook body per created record."""
    return change_notifications_outbox(raw, employees, rules).drop("topic")


def late_change_events(raw: DataFrame, max_lag_hours: float = 24.0,
                       rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Inserts that reached the stream more than ``max_lag_hours`` after they started.

    The lag is computed on microseconds: broker time (an instant, read as
    UTC) minus the zone-less start.
    """
    created = created_events(raw, rules).filter(F.col("date_debut").isNotNull())
    lag = (F.unix_micros(F.col("timestamp")) - F.col("date_debut")).cast("double") / F.lit(3.6e9)
    return (created.select("partition", "offset",
                           micros_to_wall_clock(F.col("date_debut")).alias("started_at"),
                           lag.alias("lag_hours"))
            .filter(F.col("lag_hours") > F.lit(float(max_lag_hours))))


def deduplicated_change_events(raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """One created record per group of equal (key, value) bytes: the earliest delivery.

    Records are grouped by their key and a SHA-256 digest of the value, so
    the shuffle carries 32 bytes per record instead of the whole envelope.
    ``min`` over a struct ordered by (timestamp, partition, offset) is a
    partial aggregate, so even a group of copies holding a large share of
    the stream is reduced inside each task before the shuffle.
    """
    created = created_events(raw, rules)
    first = F.min(F.struct("timestamp", "partition", "offset", "activity_id", "employee_id"))
    digest = F.sha2(F.col("value"), 256).alias("_digest")
    return created.groupBy("key", digest).agg(first.alias("_f")).select(
        "_f.partition", "_f.offset", "_f.activity_id", "_f.employee_id")


def mirror_changes(raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Valid row changes keyed by activity id, with their version.

    Valid: a UTF-8 JSON object with an object payload, ``op`` in c, r, u, d,
    and an integer employee id whenever ``after`` is present. ``after`` null
    on c, r or u is skipped. The version orders changes of one id:
    (``ts_ms``, broker time, partition, offset).
    """
    decoded = decode_changes(raw, rules)
    ok = (decoded.filter(F.col("status").isin("created", "ignored", "incomplete"))
          .filter(F.col("op").isin("c", "r", "u", "d")))
    valid = ok.filter((~F.col("has_after") | F.col("employee_id").isNotNull())
                      & ((F.col("op") == "d") | F.col("has_after")))
    key = F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("activity_id"))
    version = F.struct(F.col("ts_ms"), F.col("timestamp"), F.col("partition"), F.col("offset"))
    return valid.select(
        key.alias("activity_id"),
        version.alias("version"),
        (F.col("op") == "d").alias("deleted"),
        "employee_id",
        micros_to_wall_clock(F.col("date_debut")).alias("started_at"),
        "sport", "distance_m", "duration_s", "comment",
    ).filter(F.col("activity_id").isNotNull())


def latest_changes(changes: DataFrame) -> DataFrame:
    """The newest change per activity id (deletes kept as ``deleted`` rows)."""
    row = F.struct("version", "deleted", "employee_id", "started_at", "sport",
                   "distance_m", "duration_s", "comment")
    return changes.groupBy("activity_id").agg(F.max_by(row, F.col("version")).alias("_r")) \
        .select("activity_id", "_r.*")


def activity_mirror(raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """The activity table rebuilt from its change stream: newest change wins, deletes remove."""
    latest = latest_changes(mirror_changes(raw, rules))
    return latest.filter(~F.col("deleted")).select(*MIRROR_COLUMNS)


def activity_table_reconciliation(activities: DataFrame, raw: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Activity ids whose row disagrees with their newest change record.

    ``difference`` is ``deleted`` (deleted, yet still in the table),
    ``missing`` (not deleted, yet not there) or ``changed``, with the names of
    the ``differing`` columns. Ids without a record are not judged.
    """
    columns = MIRROR_COLUMNS[1:]
    newest = latest_changes(mirror_changes(raw, rules)).select(
        "activity_id", "version", "deleted", F.struct(*columns).alias("told"))
    stored = activities.select("activity_id", F.struct(*columns).alias("own"))
    both = newest.join(stored, "activity_id", "left")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"told.{c}").eqNullSafe(F.col(f"own.{c}")), F.lit(c)) for c in columns]))
    there = F.col("own").isNotNull()
    return (both.withColumn("columns", F.when(there & ~F.col("deleted"), differing).otherwise(F.array().cast("array<string>")))
            .withColumn("difference", F.when(there & F.col("deleted"), "deleted").when(~there & ~F.col("deleted"), "missing")
                        .when(F.size("columns") > 0, "changed"))
            .where("difference is not null")
            .select("activity_id", "difference", F.col("columns").alias("differing"), "version.partition", "version.offset"))
