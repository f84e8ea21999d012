"""Route lookups found under another spelling, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from stride.functions.spelling import plain
from stride.operators.addresses import recovered_route_lookups
from stride.plans import commute
from stride.rules import DEFAULT_RULES
from tests.conftest import data_dir

RESPONSE = '{"rows":[{"elements":[{"distance":{"value":%d}}]}]}'


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def parts(address: str) -> tuple:
    return re.findall("[0-9]+", address), "".join(c for c in plain(address) if c.isalpha())


def nearest(wanted: set, usable: dict) -> dict:
    """For each wanted address the best match, by looking at all of them."""
    known, found = [(parts(a), a, km) for a, km in usable.items()], {}
    for address in wanted:
        numbers, letters = parts(address)
        near = [(edits(letters, own), other, km) for (digits, own), other, km in known if digits == numbers and abs(len(own) - len(letters)) <= 2]
        near = [n for n in near if n[0] <= 2]
        if near:
            best = min(near, key=lambda n: (n[0], n[1].encode()))
            found[address] = (best[1], best[0], best[2])
    return found


def test_matches_equal_those_of_all_pairs(spark):
    """Made-up addresses, spelled in several ways, very short ones included."""
    draw, mode = random.Random(8), DEFAULT_RULES.rewarded_modes[0]
    streets = ["12 rue de l'Église, 75001 Paris", "12 rue Hugo 75001", "3 a", "3", "", "abc", "bc 1", "5 avenue Émile Zola", "12 rue de l'Eglize 75001 PARIS"]
    spelled = set(streets)
    for _ in range(300):
        text = list(draw.choice(streets))
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(text) + 1)
            text[at:at + draw.randrange(2)] = draw.choice(["x", "", " ", "É", "e", "-"])
        spelled.add("".join(text))
    spelled = sorted(spelled)
    usable = {a: i / 1000 for i, a in enumerate(spelled) if i % 2}
    employees = spark.createDataFrame([(a, mode) for a in spelled] + [(None, mode), ("3 b", "Voiture")], "home_address string, commute_mode string")
    routes = spark.createDataFrame([(a, "2026-01-01", RESPONSE % i if i % 2 else "{}") for i, a in enumerate(spelled)],
                                   "home_address string, requested_at string, response string")
    got = recovered_route_lookups(employees, routes).collect()
    want = nearest(set(spelled) - set(usable), usable)
    assert {r["home_address"]: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 50
    assert recovered_route_lookups(employees.limit(0), routes).count() == recovered_route_lookups(employees, routes.limit(0)).count() == 0


def test_stored_addresses(spark):
    folder = str(data_dir() / "sf0.01")
    usable = {r["home_address"]: r["distance_km"] for r in commute.route_distances(spark, folder).where("distance_km is not null").collect()}
    wanted = {r["home_address"] for r in commute.active_commuters(spark, folder).collect()} - set(usable) - {None}
    got = {r["home_address"]: tuple(r)[1:] for r in commute.recovered_route_lookups(spark, folder).collect()}
    assert got == nearest(wanted, usable)
