"""Hand-derived cases on small rows built here, odd ones included.

All names, addresses and change records below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal


from stride.functions.changes import decode_changes
from stride.operators import benefits, commute
from stride.operators.changes import change_notifications

EMPLOYEE_SCHEMA = ("employee_id long, last_name string, first_name string, business_unit string, "
                   "contract_type string, commute_mode string, gross_salary decimal(12,2), home_address string, "
                   "hire_date timestamp_ntz, contract_end timestamp_ntz, source_file string, source_row long")
ACTIVITY_SCHEMA = ("activity_id long, employee_id long, started_at timestamp_ntz, sport string, "
                   "distance_m int, duration_s int, comment string")
WALK, BIKE = "Marche/running", "Vélo/Trottinette/Autres"


def _employee(i, mode, salary, address=None, last="Martin", first="Camille"):
    return (i, last, first, "BU", "CDI", mode, salary, address, None, None, "hr.xlsx", i + 1)


def _activities(spark, counts):
    rows, next_id = [], 1
    for emp, n in counts.items():
        for _ in range(n):
            rows.append((next_id, emp, datetime(2026, 1, 5, 7), "Course à pied", 5000, 1800, None))
            next_id += 1
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def test_benefit_rules_on_boundary_rows(spark):
    employees = spark.createDataFrame([
        _employee(1, WALK, Decimal("30000.00")),
        _employee(2, BIKE, Decimal("30000.10")),
        _employee(3, "marche/running", Decimal("30000.00")),
        _employee(4, None, Decimal("30000.00")),
        _employee(5, WALK, None),
        _employee(6, "Bus", None),
        _employee(7, WALK, Decimal("20004.10")),
        _employee(1, WALK, Decimal("30000.00")),
    ], EMPLOYEE_SCHEMA)
    acts = _activities(spark, {1: 15, 2: 14, 4: 16, 5: 1, 6: 1, 99: 3})
    report = {(r.employee_id, r.commute_bonus, r.employer_cost, r.activity_count, r.wellness_days)
              for r in benefits.benefits_report(employees, acts).collect()}
    assert report == {
        (1, Decimal("1500.00"), Decimal("31500.00"), 15, 5),
        (2, Decimal("1500.01"), Decimal("31500.11"), 14, 0),
        (3, Decimal("0.00"), Decimal("30000.00"), 0, 0),
        (4, Decimal("0.00"), Decimal("30000.00"), 16, 5),
        (5, None, None, 1, 0),
        (6, Decimal("0.00"), None, 1, 0),
        (7, Decimal("1000.21"), Decimal("21004.31"), 0, 0),
    }
    assert benefits.benefits_report(employees, acts).count() == 8


def test_commute_thresholds_and_unresolved_reasons(spark):
    employees = spark.createDataFrame([
        _employee(1, WALK, Decimal("1"), "a1"), _employee(2, WALK, Decimal("1"), "a2"),
        _employee(3, BIKE, Decimal("1"), "a3"), _employee(4, BIKE, Decimal("1"), "a4"),
        _employee(5, "Bus", Decimal("1"), "a2"), _employee(6, WALK, Decimal("1"), None),
        _employee(7, WALK, Decimal("1"), "nowhere"), _employee(8, BIKE, Decimal("1"), "broken"),
        _employee(9, BIKE, Decimal("1"), "empty"), _employee(10, WALK, Decimal("1"), "a2", last=None),
    ], EMPLOYEE_SCHEMA)

    def route(m):
        return json.dumps({"rows": [{"elements": [{"distance": {"value": m}, "status": "OK"}]}]})

    asked = datetime(2026, 11, 2, 8)
    older = datetime(2025, 1, 1, 8)
    routes = spark.createDataFrame([
        ("a1", asked, route(15000)), ("a2", asked, route(15001)), ("a3", asked, route(25000)),
        ("a4", asked, route(26000)), ("a4", older, route(1000)),
        ("broken", asked, '{"rows": [{"elements": [{"status": "NOT_FOUND"}'), ("empty", asked, '{"rows": []}'),
    ], "home_address string, requested_at timestamp, response string")
    routed = commute.routed_commuters(employees, routes)
    messages = {r.employee_id: r.message for r in commute.anomaly_messages(routed).collect()}
    assert messages == {
        2: "Anomalie : Martin Camille - Marche (15.001 km > 15 km)",
        4: "Anomalie : Martin Camille - Vélo (26.0 km > 25 km)",
        10: "Anomalie : Camille - Marche (15.001 km > 15 km)",
    }
    reasons = {r.employee_id: r.reason for r in commute.unresolved_commutes(routed).collect()}
    assert reasons == {6: "no_address", 7: "no_lookup", 8: "unusable_response", 9: "unusable_response"}
    summary = commute.audit_summary(routed).first()
    assert (summary.active_commuters, summary.anomalies, summary.unresolved, summary.all_clear) == (9, 3, 4, False)


def test_change_envelopes_get_their_status(spark):
    topic = "wellbeing_cdc.public.activites_sportives"
    after = {"id": 7, "id_salarie": 1, "date_debut": 0, "sport_type": "Vélo", "distance_m": 1000,
             "temps_ecoule_s": 300, "commentaire": None}

    def env(op="c", **changes):
        image = dict(after, **changes)
        return json.dumps({"payload": {"before": None, "after": image, "op": op, "ts_ms": 1}}).encode()

    values = {
        0: env(), 1: env("u"), 2: env("r"), 3: env("d"),
        4: json.dumps({"op": "c", "after": after}).encode(),
        5: None, 6: b"\xff\xfe{}", 7: b"{broken", 8: b"", 9: b"[1,2,3]",
        10: b'{"payload": null}',
        11: json.dumps({"payload": {"op": "c", "after": None}}).encode(),
        12: env(temps_ecoule_s=None),
        13: env(id_salarie="1"),
        14: env(sport_type=None),
        15: env(distance_m=0, temps_ecoule_s=None),
        16: json.dumps({"payload": {"op": "c", "after": {"id": 3, "sport_type": "x"}}}).encode(),
        17: env(id_salarie=1.5),
    }
    expected = {0: "created", 1: "ignored", 2: "ignored", 3: "ignored", 4: "ignored", 5: "tombstone",
                6: "malformed", 7: "malformed", 8: "malformed", 9: "malformed", 10: "ignored", 11: "incomplete",
                12: "incomplete", 13: "malformed", 14: "incomplete", 15: "created", 16: "incomplete",
                17: "malformed"}
    raw = spark.createDataFrame(
        [(topic, 0, off, datetime(2026, 1, 1), b'{"id":7}', v) for off, v in values.items()]
        + [("__heartbeat", 9, 0, datetime(2026, 1, 1), b"", b"{}")],
        "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = {r.offset: r.status for r in decode_changes(raw).collect()}
    assert got == expected
    employees = spark.createDataFrame([_employee(1, WALK, None, last=None, first="")], EMPLOYEE_SCHEMA)
    notes = {r.offset: r.text for r in change_notifications(raw, employees).collect()}
    assert set(notes) == {0, 15}
    assert notes[0].startswith("Bravo Salarié Inconnu (1)! Tu viens de faire 1.0 km en 5 min de Vélo")


def test_empty_inputs_give_empty_or_zero_results(spark):
    employees = spark.createDataFrame([], EMPLOYEE_SCHEMA)
    acts = spark.createDataFrame([], ACTIVITY_SCHEMA)
    assert benefits.benefits_report(employees, acts).count() == 0
    routes = spark.createDataFrame([], "home_address string, requested_at timestamp, response string")
    summary = commute.audit_summary(commute.routed_commuters(employees, routes)).first()
    assert (summary.active_commuters, summary.anomalies, summary.all_clear) == (0, 0, True)


def test_mirror_skips_changes_without_an_integer_employee(spark):
    topic = "wellbeing_cdc.public.activites_sportives"
    image = {"id": 5, "id_salarie": 1, "date_debut": 0, "sport_type": "Vélo", "distance_m": 1,
             "temps_ecoule_s": 1, "commentaire": None}
    records = [
        (0, {"payload": {"op": "c", "after": image, "ts_ms": 1}}),
        (1, {"payload": {"op": "d", "before": {"id": 5}, "after": "oops", "ts_ms": 2}}),
        (2, {"payload": {"op": "c", "after": dict(image, id=6), "ts_ms": 1}}),
        (3, {"payload": {"op": "d", "before": {"id": 6}, "after": None, "ts_ms": 2}}),
        (4, {"payload": {"op": "u", "after": dict(image, id=7, id_salarie="1"), "ts_ms": 1}}),
    ]
    raw = spark.createDataFrame(
        [(topic, 0, off, datetime(2026, 1, 1), b"{}", json.dumps(v).encode()) for off, v in records],
        "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    from stride.operators.changes import activity_mirror
    assert sorted(r.activity_id for r in activity_mirror(raw).collect()) == [5]
