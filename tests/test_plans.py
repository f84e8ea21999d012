"""Physical plans: pruned scans, pushed filters, partial aggregation, JVM-only reports."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stride.plans import activities, benefits, changes, commute, ingest
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    benefits.benefits_report, benefits.audited_benefits_report, benefits.benefits_by_business_unit,
    benefits.yearly_wellness_days, commute.commute_audit, commute.audit_summary,
    commute.commute_label_mismatches, activities.monthly_activity_counts, activities.weekly_active_employees,
    activities.sport_mix_by_business_unit, activities.deduplicated_activity_counts,
    activities.repeated_activity_rows, changes.decoded_change_events, changes.activity_notification_texts,
    changes.pending_deliveries, changes.deduplicated_change_events, ingest.activity_contract_violations,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return str(data_dir() / "sf0.01")


def test_report_reads_one_activity_column(spark, folder):
    plan = plan_text(benefits.benefits_report(spark, folder))
    assert "ReadSchema: struct<employee_id:bigint>" in plan
    assert "partial_count" in plan


def test_year_filter_reaches_the_scan(spark, folder):
    plan = plan_text(benefits.yearly_wellness_days(spark, folder, 2026))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "started_at" in line]
    assert pushed and "GreaterThanOrEqual(started_at" in pushed[0] and "LessThan(started_at" in pushed[0]


def test_topic_filter_reaches_the_scan(spark, folder):
    plan = plan_text(changes.created_activity_events(spark, folder))
    assert re.search(r"PushedFilters: .*EqualTo\(topic,wellbeing_cdc\.public\.activites_sportives\)", plan)


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_reports_run_without_python_workers(spark, folder, job):
    plan = plan_text(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_reports_use_no_window(spark, folder, job):
    assert "Window" not in plan_text(job(spark, folder))


def test_change_filters_do_not_reparse_json(spark, folder):
    plan = plan_text(changes.pending_deliveries(spark, folder))
    filters = [line for line in plan.splitlines() if line.strip().startswith("Condition") and "from_json" in line]
    assert filters == []
    assert plan.count("Generate") >= 1
