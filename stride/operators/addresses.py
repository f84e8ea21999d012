"""Stored route lookups for addresses that were typed a little differently.

Two addresses are taken for the same if their numbers are equal and their
letters differ by a few edits at most. Comparing every pair is avoided by
cutting the letters of a known address into one piece more than edits are
allowed: one piece is then left untouched, and the other address has it at
nearly the same place. Numbers, piece and place make the join key.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stride.functions.spelling import plain
from stride.operators.commute import active_commuters, latest_routes
from stride.rules import DEFAULT_RULES, SchemeRules


def address_parts(address: Column) -> Column:
    """A struct of the ``numbers`` of an address, in order, and its plain ``letters``."""
    @F.pandas_udf("numbers string, letters string")
    def parts(addresses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"numbers": [" ".join(re.findall("[0-9]+", a)) for a in addresses],
                             "letters": ["".join(c for c in plain(a) if c.isalpha()) for a in addresses]})

    return parts(address)


def _cut(length: Column, piece: Column, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def _piece_key(numbers: Column, length: Column, piece: Column, text: Column) -> Column:
    return F.xxhash64(numbers, length, piece, text)


def _known_keys(parts: Column, edits: int) -> Column:
    """One key for each piece of a known address."""
    letters, length, pieces = parts["letters"], F.length(parts["letters"]), edits + 1
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: _piece_key(
        parts["numbers"], length, i, F.substring(letters, _cut(length, i, pieces) + 1, _cut(length, i + 1, pieces) - _cut(length, i, pieces))))


def _wanted_keys(parts: Column, edits: int) -> Column:
    """The keys under which a known address within ``edits`` can be found: any near length, each piece moved a little."""
    letters, pieces = parts["letters"], edits + 1
    near = F.sequence(F.lit(-edits), F.lit(edits))

    def of_length(more: Column) -> Column:
        length = F.length(letters) + more

        def of_piece(i: Column) -> Column:
            start, size = _cut(length, i, pieces), _cut(length, i + 1, pieces) - _cut(length, i, pieces)
            return F.transform(F.filter(near, lambda moved: start + moved >= 0), lambda moved: _piece_key(
                parts["numbers"], length, i, F.substring(letters, start + moved + 1, size)))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(edits)), of_piece))

    return F.array_distinct(F.flatten(F.transform(F.filter(near, lambda more: F.length(letters) + more >= 0), of_length)))


def recovered_route_lookups(employees: DataFrame, route_responses: DataFrame, edits: int = 2,
                            rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Commuters' addresses without a usable lookup, with the nearest one that has one.

    Case, accents, spaces and punctuation don't count, numbers must be equal.
    Of equally near addresses the smallest by code point is taken.
    """
    usable = latest_routes(route_responses).where("distance_km is not null")
    addresses = active_commuters(employees, rules).select("home_address").where("home_address is not null").distinct()
    wanted = (addresses.join(usable, "home_address", "left_anti").withColumn("parts", address_parts(F.col("home_address")))
              .select("home_address", "parts", F.explode(_wanted_keys(F.col("parts"), edits)).alias("key")))
    known = (usable.withColumn("found", address_parts(F.col("home_address")))
             .select(F.col("home_address").alias("matched_address"), "found", "distance_km", F.explode(_known_keys(F.col("found"), edits)).alias("key")))
    apart = F.levenshtein("parts.letters", "found.letters", edits)
    near = wanted.join(known, "key").where("parts.numbers = found.numbers").withColumn("edits", apart).where("edits >= 0")
    return (near.groupBy("home_address").agg(F.min(F.struct("edits", "matched_address", "distance_km")).alias("best"))
            .select("home_address", "best.matched_address", "best.edits", "best.distance_km"))
