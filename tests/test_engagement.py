"""Outings, active employees and sports practised together, against plain recomputations."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from stride.functions.spelling import plain
from stride.operators import engagement as ops
from stride.operators.activities import overlapping_activities
from stride.plans import engagement
from stride.session import new_work_dir
from stride.streaming.outputs import VersionedTable
from tests.conftest import data_dir

MONDAY = datetime(2026, 3, 2)
ROWS = "activity_id long, employee_id long, started_at timestamp_ntz, duration_s int"


def test_long_activities_reach_over_weeks(spark):
    """Made up: one activity lasts three weeks, others start within it and after it."""
    rows = [(1, 1, MONDAY, 21 * 86400), (2, 1, MONDAY + timedelta(days=9), 60), (3, 1, MONDAY + timedelta(days=20), 60),
            (4, 1, MONDAY + timedelta(days=21, hours=1), 60), (5, 1, MONDAY + timedelta(days=21, hours=4), -5), (6, 2, MONDAY, 0)]
    table = spark.createDataFrame(rows, ROWS)
    busy = {r["activity_id"]: r["busy_until"] for r in overlapping_activities(table).collect()}
    assert busy == {2: MONDAY + timedelta(days=21), 3: MONDAY + timedelta(days=21)}
    outings = sorted((r["employee_id"], r["started_at"], r["activities"]) for r in ops.activity_outings(table).collect())
    assert outings == [(1, MONDAY, 4), (1, MONDAY + timedelta(days=21, hours=4), 1), (2, MONDAY, 1)]


def test_rolling_counts_are_near_the_exact_ones(spark):
    folder = str(data_dir() / "sf0.01")
    days = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/activities.parquet").select("employee_id", "started_at").collect():
        days[r["started_at"].date()].add(r["employee_id"])
    got = {r["day"]: r["active_employees"] for r in engagement.rolling_active_employees(spark, folder).collect()}
    assert got.keys() == days.keys()
    for day, estimate in got.items():
        exact = len(set().union(*(days.get(day - timedelta(days=k), ()) for k in range(28))))
        assert estimate == pytest.approx(exact, rel=0.05)


def test_new_activities_change_only_their_days(spark):
    table = VersionedTable(f"{new_work_dir(spark, 'daily')}/daily", ["day"])
    first = spark.createDataFrame([(1, 1, MONDAY, 1), (2, 2, MONDAY, 1), (3, 1, MONDAY + timedelta(days=40), 1)], ROWS)
    ops.add_to_daily(spark, table, first, 0)
    ops.add_to_daily(spark, table, spark.createDataFrame([(4, 3, MONDAY, 1), (5, 2, MONDAY, 1)], ROWS), 1)
    assert spark.read.parquet(f"{table.path}/batch_id=1").count() == 1
    daily = table.current(spark, ops.DAILY_SCHEMA)
    assert [r["active_employees"] for r in ops.rolling_active_employees(daily).orderBy("day").collect()] == [3, 1]
    assert ops.active_in_period(daily, "2026-01-01", "2026-12-31").first()[0] == 3
    assert ops.active_in_period(daily, "2025-01-01", "2025-12-31").first()[0] == 0


def test_sport_sets_equal_a_plain_count(spark):
    folder = str(data_dir() / "sf0.01")
    practised = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/activities.parquet").select("employee_id", "sport").distinct().collect():
        practised[r["employee_id"]].add(" ".join(plain(r["sport"]).split()))
    names, total = sorted(set().union(*practised.values())), len(practised)
    share = {(n,): sum(n in s for s in practised.values()) / total for n in names}
    want, size = {}, 2
    while len(want) == 0 or any(len(k) == size - 1 for k in want):
        before = len(want)
        for chosen in combinations(names, size):
            if size == 2 or all(c in want for c in combinations(chosen, size - 1)):
                count = sum(s.issuperset(chosen) for s in practised.values())
                if 10 * count >= total:
                    want[chosen] = count
        if len(want) == before:
            break
        size += 1
    got = engagement.sports_practised_together(spark, folder).collect()
    assert {tuple(r["sports"]): r["employees"] for r in got} == want and len(got) == len(want) > 0
    for r in got:
        chance = 1.0
        for sport in r["sports"]:
            chance *= share[(sport,)]
        assert r["lift"] == pytest.approx(r["employees"] / total / chance)
    assert ops.sports_practised_together(spark.createDataFrame([], "employee_id long, sport string")).count() == 0
