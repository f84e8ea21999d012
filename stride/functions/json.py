"""Strict JSON checks as column expressions.

Spark's JSON readers also take single quotes, raw control characters and
anything after the first value. Here a text is parsed as the first element of
an array whose second one is the text's own digest: only if the text is one
whole value does the parser get as far as that, and stop there.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parsed_json(text: Column) -> Column:
    """``text`` and its digest as the elements of a variant array, or null if that is not valid JSON.

    Keep it in a column of its own when several checks follow. An object may
    repeat a key, whose last value counts; Spark takes that only with a
    setting, which is made on the session, because it is read when a query
    runs.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))


def is_one_value(parsed: Column, text: Column) -> Column:
    """Whether ``text``, in ``parsed_json`` form, holds exactly one value."""
    return (F.try_variant_get(parsed, "$[0]", "variant").isNotNull()
            & F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(F.md5(text))
            & F.try_variant_get(parsed, "$[2]", "variant").isNull())


def is_object(parsed: Column, path: str = "") -> Column:
    """Whether the first value has an object at ``path``, like ``.payload``."""
    return F.try_variant_get(parsed, f"$[0]{path}", "map<string, variant>").isNotNull()
