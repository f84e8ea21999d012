"""Smaller API pieces: stamping inserts, header names, stream dispatch, zone independence."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

import pytest

from stride.operators.ingest import ContractViolation, accepted_rows, label_violations
from stride.plans import activities, ingest
from stride.sources.tables import read_table
from stride.sources.workbooks import normalize_headers
from tests.conftest import data_dir


def test_insert_now_stamps_and_numbers_rows(spark):
    folder = str(data_dir() / "sf0.001")
    target = tempfile.mkdtemp(prefix="insert-") + "/table"
    read_table(spark, folder, "activities").write.parquet(target)
    before = spark.read.parquet(target)
    n_before, max_before = before.count(), before.agg(F.max("activity_id")).first()[0]
    inserts = read_table(spark, folder, "activity_inserts").filter(F.col("activity_id").isNull())
    batch = accepted_rows(label_violations(inserts, before))
    now = datetime(2026, 5, 4, 12, 30, 15)
    ingest.insert_now(spark, batch, target, now)
    after = spark.read.parquet(target)
    added = after.filter(F.col("activity_id") > max_before)
    assert after.count() == n_before + batch.count()
    assert added.filter(F.col("started_at") != F.lit(now)).count() == 0
    ids = sorted(r[0] for r in added.select("activity_id").collect())
    assert ids == list(range(max_before + 1, max_before + 1 + batch.count()))


def test_insert_now_refuses_rows_that_break_the_contract(spark):
    folder = str(data_dir() / "sf0.001")
    target = tempfile.mkdtemp(prefix="insert-") + "/table"
    read_table(spark, folder, "activities").write.parquet(target)
    before = spark.read.parquet(target).count()
    with pytest.raises(ContractViolation):
        ingest.insert_now(spark, read_table(spark, folder, "activity_inserts"), target, datetime(2026, 5, 4))
    assert spark.read.parquet(target).count() == before


def test_insert_activities_now_keeps_every_row(spark):
    folder = str(data_dir() / "sf0.01")
    now = datetime(2026, 1, 2, 3, 4, 5)
    rows = ingest.insert_activities_now(spark, folder, now)
    assert rows.count() == read_table(spark, folder, "activity_inserts").count()
    assert rows.select("started_at").distinct().collect()[0][0] == now


def test_header_names_lose_spaces_and_apostrophes(spark):
    df = spark.createDataFrame([(1, "x", "y")], ["ID salarié", "Pratique d'un sport", "Moyen de déplacement"])
    assert normalize_headers(df).columns == ["ID_salarié", "Pratique_dun_sport", "Moyen_de_déplacement"]


def test_command_line_exports_the_report(tmp_path):
    import subprocess
    import sys
    from pathlib import Path
    root = Path(__file__).resolve().parents[1]
    out = tmp_path / "report"
    done = subprocess.run([sys.executable, "-m", "stride", "--shuffle-partitions", "4", "report",
                           str(data_dir() / "sf0.001"), str(out), "--single-file"],
                          cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    files = list(out.glob("*.csv"))
    assert len(files) == 1 and files[0].read_text(encoding="utf-8").startswith("ID_salarié,Nom,")


def test_webhook_posts_carry_the_record_key():
    from stride.sinks.delivery import webhook_request
    request = webhook_request("http://chat.invalid/hook", '{"text": "hi"}', ("activities", 3, 41))
    again = webhook_request("http://chat.invalid/hook", '{"text": "hi"}', ("activities", 3, 41))
    assert request.get_method() == "POST"
    assert request.data == b'{"text": "hi"}'
    assert request.get_header("Content-type") == "application/json"
    assert request.get_header("Idempotency-key") == "activities/3/41" == again.get_header("Idempotency-key")
