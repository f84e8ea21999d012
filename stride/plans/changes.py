"""Change-stream jobs in batch form over the stored broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stride.operators import changes as ops
from stride.operators import notifications as notes
from stride.rules import DEFAULT_RULES, SchemeRules
from stride.sources.tables import read_table


def decoded_change_events(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Every activity-topic record with its status and, when created, its fields."""
    return ops.decoded_change_events(read_table(spark, folder, "change_messages"), rules)


def created_activity_events(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Activity inserts with the five notified fields."""
    return ops.created_activity_events(read_table(spark, folder, "change_messages"), rules)


def change_dead_letters(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Bad records with raw value and reason."""
    return ops.change_dead_letters(read_table(spark, folder, "change_messages"), rules)


def change_event_status_counts(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Records per status."""
    return ops.change_event_status_counts(read_table(spark, folder, "change_messages"), rules)


def named_change_events(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Created events with the employee's display name or the unknown label."""
    return ops.named_change_events(read_table(spark, folder, "change_messages"),
                                   read_table(spark, folder, "employees"), rules)


def late_change_events(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Inserts that reached the stream more than a day after they started."""
    return ops.late_change_events(read_table(spark, folder, "change_messages"), rules=rules)


def deduplicated_change_events(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Created events with re-deliveries removed (earliest delivery kept)."""
    return ops.deduplicated_change_events(read_table(spark, folder, "change_messages"), rules)


def activity_mirror(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """The activity table rebuilt from the whole change stream in one batch."""
    return ops.activity_mirror(read_table(spark, folder, "change_messages"), rules)


def activity_table_reconciliation(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Activity rows that the change stream contradicts: lost inserts, missed updates, deleted rows still there."""
    return ops.activity_table_reconciliation(read_table(spark, folder, "activities"), read_table(spark, folder, "change_messages"), rules)


def employee_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One display name per HR employee id."""
    return notes.employee_directory(read_table(spark, folder, "employees"))


def activity_notification_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The congratulation text of every stored activity."""
    return notes.activity_notification_texts(read_table(spark, folder, "activities"),
                                             read_table(spark, folder, "employees"))


def webhook_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Webhook JSON bodies of every stored activity's text."""
    return notes.webhook_payloads(read_table(spark, folder, "activities"), read_table(spark, folder, "employees"))


def pending_deliveries(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Created records with no successful post in the delivery log."""
    created = ops.created_events(read_table(spark, folder, "change_messages"), rules)
    return notes.pending_deliveries(created, read_table(spark, folder, "delivery_attempts"))


def delivery_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Logged attempts per attempt number and status code."""
    return notes.delivery_outcome_summary(read_table(spark, folder, "delivery_attempts"))


# Reference SQL (DuckDB dialect, tables as views under their names).

INTEGER_TYPES_SQL = "('BIGINT', 'UBIGINT')"

DECODED_CHANGES_CTE_SQL = f"""
raw AS (
  SELECT topic, partition, "offset", "timestamp", key, value,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
  FROM change_messages WHERE topic = 'wellbeing_cdc.public.activites_sportives'),
valid AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM raw),
obj AS (
  SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS is_obj FROM valid),
docs AS (
  SELECT *, CASE WHEN is_obj THEN js END AS doc FROM obj),
typed AS (
  SELECT *,
    json_type(doc, '$.payload') AS payload_type,
    json_extract_string(doc, '$.payload.op') AS op_raw,
    json_type(doc, '$.payload.after') AS after_type,
    json_type(doc, '$.payload.after.id_salarie') AS id_type,
    json_type(doc, '$.payload.after.sport_type') AS sport_type_t,
    json_type(doc, '$.payload.after.distance_m') AS dist_type,
    json_type(doc, '$.payload.after.temps_ecoule_s') AS dur_type
  FROM docs),
fields AS (
  SELECT *,
    CASE WHEN id_type IN {INTEGER_TYPES_SQL} THEN json_extract(doc, '$.payload.after.id_salarie')::BIGINT END AS emp,
    CASE WHEN sport_type_t IS NOT NULL AND sport_type_t <> 'NULL'
         THEN json_extract_string(doc, '$.payload.after.sport_type') END AS sport_v,
    CASE WHEN dist_type IN {INTEGER_TYPES_SQL} THEN json_extract(doc, '$.payload.after.distance_m')::INTEGER END AS dist_v,
    CASE WHEN dur_type IN {INTEGER_TYPES_SQL} THEN json_extract(doc, '$.payload.after.temps_ecoule_s')::INTEGER END AS dur_v,
    json_extract_string(doc, '$.payload.after.commentaire') AS comment_v,
    CASE WHEN json_type(doc, '$.payload.after.date_debut') IN {INTEGER_TYPES_SQL}
         THEN json_extract(doc, '$.payload.after.date_debut')::BIGINT END AS date_debut_v
  FROM typed),
decoded AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN NOT is_obj THEN 'malformed'
         WHEN id_type IS NOT NULL AND id_type <> 'NULL' AND id_type NOT IN {INTEGER_TYPES_SQL} THEN 'malformed'
         WHEN payload_type IS DISTINCT FROM 'OBJECT' OR op_raw IS DISTINCT FROM 'c' THEN 'ignored'
         WHEN after_type IS DISTINCT FROM 'OBJECT' OR emp IS NULL OR sport_v IS NULL
              OR (coalesce(dist_v, 0) <> 0 AND dur_v IS NULL) THEN 'incomplete'
         ELSE 'created' END AS status,
    CASE WHEN payload_type = 'OBJECT' THEN op_raw END AS op
  FROM fields)
"""

DECODED_CHANGE_EVENTS_SQL = f"""
WITH {DECODED_CHANGES_CTE_SQL}
SELECT partition, "offset", status, op,
       CASE WHEN status = 'created' THEN emp END AS employee_id,
       CASE WHEN status = 'created' THEN sport_v END AS sport,
       CASE WHEN status = 'created' THEN dist_v END AS distance_m,
       CASE WHEN status = 'created' THEN dur_v END AS duration_s,
       CASE WHEN status = 'created' THEN comment_v END AS comment
FROM decoded
"""

CREATED_ACTIVITY_EVENTS_SQL = f"""
WITH {DECODED_CHANGES_CTE_SQL}
SELECT partition, "offset", emp AS employee_id, sport_v AS sport, dist_v AS distance_m, dur_v AS duration_s,
       comment_v AS comment
FROM decoded WHERE status = 'created'
"""

CHANGE_DEAD_LETTERS_SQL = f"""
WITH {DECODED_CHANGES_CTE_SQL}
SELECT partition, "offset", value, status AS reason FROM decoded
WHERE status IN ('tombstone', 'malformed', 'incomplete')
"""

CHANGE_EVENT_STATUS_COUNTS_SQL = f"""
WITH {DECODED_CHANGES_CTE_SQL}
SELECT status, count(*)::BIGINT AS records FROM decoded GROUP BY status
"""

DIRECTORY_CTE_SQL = """
latest_hr AS (
  SELECT employee_id, arg_max({'f': first_name, 'l': last_name}, (source_file, source_row)) AS n
  FROM employees GROUP BY employee_id),
directory AS (
  SELECT employee_id, nullif(concat_ws(' ', nullif(n.f, ''), nullif(n.l, '')), '') AS full_name FROM latest_hr)
"""

NAMED_CHANGE_EVENTS_SQL = f"""
WITH {DECODED_CHANGES_CTE_SQL}, {DIRECTORY_CTE_SQL}
SELECT d.partition, d."offset", d.emp AS employee_id,
       coalesce(r.full_name, 'Salarié Inconnu (' || d.emp::VARCHAR || ')') AS display_name
FROM decoded d LEFT JOIN directory r ON r.employee_id = d.emp WHERE d.status = 'created'
"""

LATE_CHANGE_EVENTS_SQL = f"""
WITH {DECODED_CHANGES_CTE_SQL},
l AS (SELECT partition, "offset", make_timestamp(date_debut_v) AS started_at,
             (epoch_us("timestamp") - date_debut_v) / 3.6e9 AS lag_hours
      FROM decoded WHERE status = 'created' AND date_debut_v IS NOT NULL)
SELECT * FROM l WHERE lag_hours > 24
"""

DEDUPLICATED_CHANGE_EVENTS_SQL = f"""
WITH {DECODED_CHANGES_CTE_SQL},
c AS (SELECT *, CASE WHEN json_type(doc, '$.payload.after.id') IN {INTEGER_TYPES_SQL}
                     THEN json_extract(doc, '$.payload.after.id')::BIGINT END AS aid
      FROM decoded WHERE status = 'created'),
r AS (SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", partition, "offset") AS rn FROM c)
SELECT partition, "offset", aid AS activity_id, emp AS employee_id FROM r WHERE rn = 1
"""

EMPLOYEE_DIRECTORY_SQL = f"""
WITH {DIRECTORY_CTE_SQL}
SELECT employee_id, full_name FROM directory
"""

NOTIFICATION_TEXT_SQL = """
'Bravo ' || name || CASE WHEN distance_m IS NOT NULL AND distance_m <> 0
    THEN '! Tu viens de faire ' || printf('%.1f', distance_m / 1000.0) || ' km en '
         || round_even(duration_s / 60.0, 0)::BIGINT::VARCHAR || ' min de ' || sport || ' ! Quelle énergie !'
    ELSE '! Tu as fait du ' || sport || ' ! Quelle énergie !' END
|| CASE WHEN comment IS NOT NULL AND comment <> '' THEN chr(10) || '> "' || comment || '"' ELSE '' END
"""

ACTIVITY_NOTIFICATION_TEXTS_SQL = f"""
WITH {DIRECTORY_CTE_SQL},
n AS (SELECT a.*, coalesce(d.full_name, 'Salarié Inconnu (' || a.employee_id::VARCHAR || ')') AS name
      FROM activities a LEFT JOIN directory d ON d.employee_id = a.employee_id)
SELECT activity_id, employee_id, {NOTIFICATION_TEXT_SQL} AS text FROM n
"""

PENDING_DELIVERIES_SQL = f"""
WITH {DECODED_CHANGES_CTE_SQL},
s AS (SELECT topic, partition, "offset", count(DISTINCT attempt_id) AS attempts,
             bool_or(coalesce(status_code = 200, false)) AS delivered
      FROM delivery_attempts GROUP BY ALL)
SELECT d.partition, d."offset", coalesce(s.attempts, 0)::BIGINT AS attempts
FROM decoded d LEFT JOIN s ON s.topic = d.topic AND s.partition = d.partition AND s."offset" = d."offset"
WHERE d.status = 'created' AND NOT coalesce(s.delivered, false)
"""

DELIVERY_OUTCOME_SUMMARY_SQL = """
SELECT attempt, status_code, count(DISTINCT attempt_id)::BIGINT AS attempts FROM delivery_attempts GROUP BY ALL
"""


def notification_delivery(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES,
                          make_transport=None) -> DataFrame:
    """One delivery run over the stored records: post what the earlier log has not delivered.

    The outbox is built from the created change records; records the
    delivery log shows as posted with status 200 are skipped, failed ones
    are retried with the next attempt number. The outcomes are appended to a
    log in the shared folder (one action, so each row is posted once) and
    returned. Without a transport nothing is posted and each outcome says so.
    """
    from stride.session import new_work_dir
    from stride.sinks.delivery import deliver_and_log, simulated_transport
    raw = read_table(spark, folder, "change_messages")
    outbox = ops.change_notifications_outbox(raw, read_table(spark, folder, "employees"), rules)
    log_path = f"{new_work_dir(spark, 'delivery')}/log"
    deliver_and_log(outbox, log_path, read_table(spark, folder, "delivery_attempts"),
                    make_transport or simulated_transport)
    return spark.read.parquet(log_path)


ACTIVITY_TABLE_RECONCILIATION_SQL = f"""
WITH {DECODED_CHANGES_CTE_SQL},
m AS (
  SELECT *,
    CASE WHEN json_type(doc, CASE op_raw WHEN 'd' THEN '$.payload.before.id' ELSE '$.payload.after.id' END) IN {INTEGER_TYPES_SQL}
         THEN json_extract(doc, CASE op_raw WHEN 'd' THEN '$.payload.before.id' ELSE '$.payload.after.id' END)::BIGINT END AS aid,
    CASE WHEN json_type(doc, '$.payload.ts_ms') IN {INTEGER_TYPES_SQL} THEN json_extract(doc, '$.payload.ts_ms')::BIGINT END AS ts_ms
  FROM decoded
  WHERE is_obj AND payload_type = 'OBJECT' AND op_raw IN ('c', 'r', 'u', 'd')
    AND (after_type IS NULL OR after_type = 'NULL' OR emp IS NOT NULL) AND (op_raw = 'd' OR after_type = 'OBJECT')),
w AS (SELECT * FROM m WHERE aid IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY aid ORDER BY ts_ms DESC NULLS LAST, "timestamp" DESC, partition DESC, "offset" DESC) = 1),
j AS (SELECT w.aid AS activity_id, w.op_raw = 'd' AS gone, a.activity_id IS NOT NULL AS there, w.partition, w."offset",
             list_filter([
               CASE WHEN a.employee_id IS DISTINCT FROM w.emp THEN 'employee_id' END,
               CASE WHEN a.started_at IS DISTINCT FROM make_timestamp(w.date_debut_v) THEN 'started_at' END,
               CASE WHEN a.sport IS DISTINCT FROM w.sport_v THEN 'sport' END,
               CASE WHEN a.distance_m IS DISTINCT FROM w.dist_v THEN 'distance_m' END,
               CASE WHEN a.duration_s IS DISTINCT FROM w.dur_v THEN 'duration_s' END,
               CASE WHEN a.comment IS DISTINCT FROM w.comment_v THEN 'comment' END], lambda x: x IS NOT NULL) AS differing
      FROM w LEFT JOIN activities a ON a.activity_id = w.aid)
SELECT activity_id, CASE WHEN gone THEN 'deleted' WHEN NOT there THEN 'missing' ELSE 'changed' END AS difference,
       CASE WHEN gone OR NOT there THEN []::VARCHAR[] ELSE differing END AS differing, partition, "offset"
FROM j WHERE CASE WHEN gone THEN there ELSE NOT there OR len(differing) > 0 END
"""
