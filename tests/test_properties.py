"""Generators, approximate reports, id numbering and learned checks, against brute force."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stride.operators import ingest as ingest_ops
from stride.operators import synthetic as syn
from stride.plans import activities, commute, synthetic
from stride.sources.tables import read_table
from tests.conftest import data_dir

AS_OF = datetime(2026, 3, 15, 9, 45, 30)


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_generators_ignore_partitioning(spark):
    folder = str(data_dir() / "sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = _rows(synthetic.activity_history(spark, folder, n=2000, as_of=AS_OF, seed=5), "activity_id")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    b = _rows(synthetic.activity_history(spark, folder, n=2000, as_of=AS_OF, seed=5), "activity_id")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    c = _rows(synthetic.activity_history(spark, folder, n=2000, as_of=AS_OF, seed=6), "activity_id")
    assert a != c


def test_generated_values_stay_in_their_ranges(spark):
    rows = syn.synthetic_activities(spark, 20000, 3).collect()
    assert len(rows) == 20000 and sorted(r.draw for r in rows) == list(range(20000))
    sports = Counter(r.sport for r in rows)
    assert set(sports) == set(syn.SPORTS)
    assert all(3500 < n < 4500 for n in sports.values())
    assert set(r.comment for r in rows) == set(syn.COMMENTS)
    for r in rows:
        if r.sport == "Escalade":
            assert r.distance_m is None and 3600 <= r.duration_s <= 7200
        elif r.sport == "Course à pied":
            assert 3000 <= r.distance_m <= 15000
            assert int(r.distance_m * 5 * 60 / 1000) <= r.duration_s <= int(r.distance_m * 7 * 60 / 1000)
        else:
            assert 10000 <= r.distance_m <= 50000 and 1800 <= r.duration_s <= 7200


def test_start_times_cover_the_year_before_as_of(spark):
    rows = syn.synthetic_start_times(spark, 20000, AS_OF, 9).collect()
    earliest, latest = AS_OF - timedelta(days=365), AS_OF - timedelta(days=1)
    offsets = set()
    for r in rows:
        delta = r.started_at - earliest
        hours = delta.seconds // 3600
        assert 0 <= delta.days <= 364 and 6 <= hours <= 19
        assert (r.started_at.minute, r.started_at.second) == (AS_OF.minute, AS_OF.second)
        offsets.add(delta.days)
    assert len(offsets) > 360
    assert min(r.started_at for r in rows) >= earliest and max(r.started_at for r in rows) <= latest + timedelta(hours=19)


def test_sampled_employees_follow_pool_shares(spark):
    folder = str(data_dir() / "sf0.01")
    pool = [r.employee_id for r in synthetic.sampling_pool(spark, folder).collect()]
    n = 60000
    drawn = synthetic.sampled_employees(spark, folder, n=n, seed=21).collect()
    assert len(drawn) == n and len({r.draw for r in drawn}) == n
    share = Counter(pool)
    got = Counter(r.employee_id for r in drawn)
    assert set(got) <= set(share)
    for emp, k in share.most_common(5):
        expected = n * k / len(pool)
        assert abs(got[emp] - expected) < 6 * expected ** 0.5 + 5


def test_consecutive_ids_do_not_depend_on_partition_count(spark):
    folder = str(data_dir() / "sf0.01")
    batch = read_table(spark, folder, "activity_inserts")
    acts = read_table(spark, folder, "activities")
    results = []
    for parts in ("1", "5", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(_rows(ingest_ops.assign_activity_ids(batch, acts), "activity_id"))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
    ids = [r[0] for r in results[0]]
    assert ids == list(range(ids[0], ids[0] + len(ids)))


def test_approx_monthly_active_within_five_percent(spark):
    folder = str(data_dir() / "sf0.1")
    approx = {r.month: r.active_employees for r in activities.approx_monthly_active_employees(spark, folder).collect()}
    acts = read_table(spark, folder, "activities")
    exact = {r.month: r.n for r in acts.groupBy(F.trunc(F.col("started_at").cast("date"), "month").alias("month"))
             .agg(F.count_distinct("employee_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def _rank_ok(values, value, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < value)
    hi = sum(1 for v in values if v <= value)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n and value in values


def test_approx_distance_percentiles_hold_rank_bound(spark):
    folder = str(data_dir() / "sf0.01")
    result = activities.approx_distance_percentiles_by_sport(spark, folder).collect()
    acts = read_table(spark, folder, "activities").filter(F.col("distance_m").isNotNull()).collect()
    by_sport = {}
    for r in acts:
        by_sport.setdefault(r.sport, []).append(r.distance_m)
    assert {r.sport for r in result} == set(by_sport)
    for r in result:
        values = by_sport[r.sport]
        assert r.n == len(values)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(values, value, q)


def test_commute_percentiles_hold_rank_bound(spark):
    folder = str(data_dir() / "sf0.01")
    result = commute.approx_commute_distance_percentiles_by_mode(spark, folder).collect()
    routes = commute.commuter_routes(spark, folder).filter(F.col("distance_km").isNotNull()).collect()
    by_mode = {}
    for r in routes:
        by_mode.setdefault(r.commute_mode, []).append(r.distance_km)
    for r in result:
        assert r.n == len(by_mode[r.commute_mode])
        assert _rank_ok(by_mode[r.commute_mode], r.p50, 0.5) and _rank_ok(by_mode[r.commute_mode], r.p90, 0.9)
