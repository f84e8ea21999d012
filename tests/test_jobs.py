"""Jobs that write: ingest, history load, counts merge, month layout, CSV export, delivery, JDBC."""

from __future__ import annotations

import csv
import glob
import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stride.plans import activities, benefits, changes, ingest, synthetic
from stride.sinks.delivery import deliver_and_log
from stride.sinks.files import AppendFailed, export_csv
from stride.operators.ingest import max_activity_id
from stride.sources.tables import footer_max, read_table
from stride.streaming.outputs import VersionedTable
from tests.compare import normalise, spark_rows
from tests.conftest import data_dir


def _copy_activities(spark, folder: str) -> str:
    target = tempfile.mkdtemp(prefix="activities-") + "/table"
    read_table(spark, folder, "activities").write.parquet(target)
    return target


def test_ingest_batch_quarantines_and_appends(spark):
    folder = str(data_dir() / "sf0.001")
    target = _copy_activities(spark, folder)
    quarantine = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    before = spark.read.parquet(target).count()
    batch = read_table(spark, folder, "activity_inserts")
    appended = ingest.ingest_batch(spark, batch, target, quarantine)
    n_appended = appended.count()
    after = spark.read.parquet(target)
    assert after.count() == before + n_appended
    assert after.select("activity_id").distinct().count() == after.count()
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() + n_appended == batch.count()
    assert rejected.filter(F.size("violations") == 0).count() == 0


def test_max_id_from_footers_matches_the_scan(spark):
    folder = str(data_dir() / "sf0.01")
    target = tempfile.mkdtemp(prefix="ids-") + "/table"
    read_table(spark, folder, "activities").repartition(5).write.parquet(target)
    scanned = spark.read.parquet(target).agg(F.max("activity_id")).first()[0]
    assert footer_max(spark, target, "activity_id") == scanned
    assert max_activity_id(spark.read.parquet(target), target) == scanned
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
    # A file whose ids are all null has no min/max statistics; the scan answers.
    spark.createDataFrame([(None, 1), (None, 2)], "activity_id long, x int") \
        .write.mode("append").parquet(target + "-nulls")
    spark.createDataFrame([(7, 1)], "activity_id long, x int").write.mode("append").parquet(target + "-nulls")
    assert max_activity_id(spark.read.parquet(target + "-nulls"), target + "-nulls") == 7
    spark.createDataFrame([], "activity_id long, x int").write.parquet(target + "-empty")
    assert max_activity_id(spark.read.parquet(target + "-empty"), target + "-empty") == 0


def test_ingest_new_ids_are_above_every_existing_and_given_id(spark):
    folder = str(data_dir() / "sf0.01")
    rows = ingest.activity_ingest(spark, folder)
    existing_max = read_table(spark, folder, "activities").agg(F.max("activity_id")).first()[0]
    given = read_table(spark, folder, "activity_inserts").filter(F.col("activity_id").isNotNull())
    given_max = given.agg(F.max("activity_id")).first()[0]
    new_ids = rows.join(given.select("activity_id"), "activity_id", "left_anti")
    assert new_ids.agg(F.min("activity_id")).first()[0] > max(existing_max, given_max)
    assert rows.select("activity_id").distinct().count() == rows.count()


def test_append_to_unwritable_target_fails_loudly(spark):
    folder = str(data_dir() / "sf0.001")
    batch = read_table(spark, folder, "activities").limit(3)
    blocker = tempfile.mkdtemp(prefix="blocked-") + "/file"
    with open(blocker, "w") as f:
        f.write("not a table")
    with pytest.raises(AppendFailed):
        from stride.sinks.files import append_parquet
        append_parquet(batch, blocker + "/table")


def test_history_load_checks_contract_and_appends(spark):
    folder = str(data_dir() / "sf0.001")
    target = _copy_activities(spark, folder)
    before = spark.read.parquet(target)
    max_before = before.agg(F.max("activity_id")).first()[0]
    rows = synthetic.load_activity_history(spark, read_table(spark, folder, "sport_declarations"),
                                           read_table(spark, folder, "employees"), target, 500,
                                           datetime(2026, 6, 1, 8, 30), 11)
    after = spark.read.parquet(target)
    assert after.count() == before.count() + 500
    assert rows.agg(F.min("activity_id")).first()[0] == max_before + 1
    assert after.select("activity_id").distinct().count() == after.count()


def test_counts_merge_writes_only_changed_employees(spark):
    folder = str(data_dir() / "sf0.01")
    acts = read_table(spark, folder, "activities")
    batch = read_table(spark, folder, "activity_inserts")
    table = VersionedTable(tempfile.mkdtemp(prefix="counts-") + "/counts", ["employee_id"])
    ingest.build_stored_counts(acts, table)
    before = set(glob.glob(f"{table.path}/*/*.parquet"))
    changed = ingest.merge_batch_into_counts(spark, table, batch, acts, 1)
    assert before <= set(glob.glob(f"{table.path}/*/*.parquet"))
    expected = ingest.incremental_activity_counts(spark, folder)
    assert changed.count() == spark.read.parquet(f"{table.path}/batch_id=1").count() == expected.filter("changed").count()
    stored = table.current(spark, ingest.COUNTS_SCHEMA)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.drop("changed").collect()))


def test_blank_text_is_blank_in_csv(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/blank"
    export_csv(spark.createDataFrame([("a", "", None)], "x string, y string, z string"), out, single_file=True)
    with open(glob.glob(f"{out}/*.csv")[0], encoding="utf-8") as f:
        assert f.read() == "x,y,z\na,,\n"


def test_month_layout_overwrites_only_present_months(spark):
    folder = str(data_dir() / "sf0.001")
    out = tempfile.mkdtemp(prefix="months-") + "/by_month"
    activities.write_activities_by_month(spark, folder, out)
    months = sorted(p.split("month=")[1] for p in glob.glob(f"{out}/month=*"))
    one = read_table(spark, folder, "activities").filter(
        F.date_format("started_at", "yyyy-MM") == months[0]).limit(1)
    from stride.sinks.files import write_by_month
    write_by_month(one, out)
    back = spark.read.parquet(out)
    assert back.filter(F.col("month") == months[0]).count() == 1
    others = read_table(spark, folder, "activities").filter(F.date_format("started_at", "yyyy-MM") != months[0])
    assert back.filter(F.col("month") != months[0]).count() == others.count()
    pruned = back.filter(F.col("month") == months[-1])
    assert "PartitionFilters: [isnotnull(month" in pruned._jdf.queryExecution().executedPlan().toString()


def test_csv_export_round_trip(spark):
    folder = str(data_dir() / "sf0.001")
    out = tempfile.mkdtemp(prefix="csv-") + "/report"
    benefits.export_benefits_report(spark, folder, out, single_file=True)
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0][0] == "ID_salarié" and rows[0][-1] == "jours_bien_etre_acquis"
    assert len(rows) - 1 == benefits.benefits_report(spark, folder).count()


def test_exported_report_reads_back_as_it_was(spark):
    folder = str(data_dir() / "sf0.01")
    read = benefits.exported_benefits_report(spark, folder)
    report = benefits.benefits_report(spark, folder)
    # Blank text is null in a CSV file.
    blank = report.select(*[F.nullif(F.col(n), F.lit("")).alias(n) if t == "string" else F.col(n) for n, t in report.dtypes])
    assert [t for _, t in read.dtypes] == [t for _, t in report.dtypes]
    assert normalise(spark_rows(read)) == normalise(spark_rows(blank))


def test_payloads_hold_the_message_texts(spark):
    folder = str(data_dir() / "odd")
    texts = {r["activity_id"]: r["text"] for r in changes.activity_notification_texts(spark, folder).collect()}
    payloads = {r["activity_id"]: json.loads(r["payload"]) for r in changes.webhook_payloads(spark, folder).collect()}
    assert payloads == {i: {"text": text} for i, text in texts.items()}


def test_delivery_run_covers_what_is_pending(spark):
    folder = str(data_dir() / "sf0.01")
    run = changes.notification_delivery(spark, folder).collect()
    pending = {(r["partition"], r["offset"]) for r in changes.pending_deliveries(spark, folder).collect()}
    assert {(r["partition"], r["offset"]) for r in run} == pending and len(run) == len(pending)


def test_delivery_posts_pending_once_and_logs_outcomes(spark):
    folder = str(data_dir() / "sf0.001")
    from stride.operators.changes import change_notifications_outbox
    outbox = change_notifications_outbox(read_table(spark, folder, "change_messages"),
                                         read_table(spark, folder, "employees"))
    log_path = tempfile.mkdtemp(prefix="log-") + "/log"

    def flaky_transport():
        # Made-up webhook behaviour for the test: every third record is rate-limited.
        def post(payload, record):
            return (429, "HTTP 429") if record[2] % 3 == 0 else (200, None)
        return post

    deliver_and_log(outbox, log_path, None, flaky_transport)
    first = spark.read.parquet(log_path)
    assert first.count() == outbox.count()
    failed = first.filter(F.col("status_code") != 200).count()
    assert failed > 0

    def healthy_transport():
        def post(payload, record):
            return 200, None
        return post

    deliver_and_log(outbox, log_path, spark.read.parquet(log_path), healthy_transport)
    log = spark.read.parquet(log_path)
    assert log.count() == outbox.count() + failed
    assert log.filter("attempt = 2").count() == failed
    assert log.filter("status_code = 200").select("partition", "offset").distinct().count() == outbox.count()
