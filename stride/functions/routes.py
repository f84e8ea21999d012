"""Parsing stored route-lookup responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from stride.functions.json import is_one_value, parsed_json

# Only the part of the lookup response that is read: rows[0].elements[0].distance.value.
ROUTE_RESPONSE_SCHEMA = T.StructType([
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("elements", T.ArrayType(T.StructType([
            T.StructField("distance", T.StructType([
                T.StructField("value", T.DoubleType()),
            ])),
        ]))),
    ]))),
])


def route_distance_km(response: Column) -> Column:
    """Metres of the first route element divided by 1000, unrounded.

    Null when the response is null, not valid JSON, has no first row or
    element, or lacks ``distance.value``. ``get`` returns null for a missing
    index, so a bad response never fails the job. A distance that is text,
    even ``"NaN"``, is none.
    """
    parsed = F.from_json(response, ROUTE_RESPONSE_SCHEMA)
    first_row = F.get(parsed.getField("rows"), 0)
    first_element = F.get(first_row.getField("elements"), 0)
    metres = first_element.getField("distance").getField("value")
    usable = is_one_value(parsed_json(response), response) & ~F.isnan(metres) & (F.abs(metres) < float("inf"))
    return F.when(usable, metres / F.lit(1000.0))
