"""Texts that lenient JSON readers take, and strict ones must not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stride.functions.changes import decode_changes
from stride.functions.routes import route_distance_km
from stride.rules import DEFAULT_RULES

# Made-up change record and variants of it that are deliberately broken.
GOOD = '{"payload":{"op":"c","ts_ms":1,"after":{"id":1,"id_salarie":2,"sport_type":"x","distance_m":1,"temps_ecoule_s":3}}}'
RECORDS = [
    (GOOD, "created"), (f" {GOOD}\n", "created"), (GOOD + " x", "malformed"), (GOOD + GOOD, "malformed"), (GOOD + ",1", "malformed"),
    (GOOD + "]", "malformed"), (GOOD + "] end", "malformed"), (GOOD + "][", "malformed"), (GOOD + ',"x"]', "malformed"),
    (GOOD.replace('"op":"c"', '"op":"d","op":"c"'), "created"), (GOOD.replace('"id":1', '"id":7,"id":1'), "created"),
    (GOOD.replace('"', "'"), "malformed"), (GOOD.replace('"x"', '"a\tb"'), "malformed"), ("[1]", "malformed"), ("", "malformed"),
    ('{"payload":{"op":"c","after":"{\\"id_salarie\\":2,\\"sport_type\\":\\"x\\"}"}}', "incomplete"),
]
ROUTE = '{"rows":[{"elements":[{"distance":{"value":%s}}]}]}'
ROUTES = [(ROUTE % 1500, 1.5), (ROUTE % 1500 + " x", None), (ROUTE % 1500 + "]x", None), (ROUTE % 1500 + "]", None),
          ('{"status":"a","status":"b",' + (ROUTE % 1500)[1:], 1.5), (ROUTE % '"NaN"', None), ((ROUTE % 1500).replace('"', "'"), None), (None, None)]


def test_change_records_are_parsed_strictly(spark):
    rows = [(DEFAULT_RULES.activity_topic, 0, i, None, None, text.encode()) for i, (text, _) in enumerate(RECORDS)]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    assert [r["status"] for r in decode_changes(raw).orderBy("offset").collect()] == [status for _, status in RECORDS]


@pytest.mark.parametrize("response,kilometres", ROUTES)
def test_routes_are_parsed_strictly(spark, response, kilometres):
    assert spark.createDataFrame([(response,)], "r string").select(route_distance_km(F.col("r"))).first()[0] == kilometres
