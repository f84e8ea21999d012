"""Reproducible pseudo-random draws as pure column expressions.

A draw is a hash of ``(seed, row number, tag)``, so it depends only on the
parameters and the row's own number, never on partitioning, task order or
retries: a lost executor recomputes exactly the same values. ``rand(seed)``
would not do, because its values change with the partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_BITS = 2 ** 53


def draw_bits(seed: int, row: Column, tag: str) -> Column:
    """A non-negative 63-bit hash of the seed, the row number and a tag."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), row.cast("long"), F.lit(tag)) \
        .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uniform_int(seed: int, row: Column, tag: str, low: int, high: int) -> Column:
    """An integer uniform over ``low..high`` inclusive."""
    span = int(high) - int(low) + 1
    return (F.lit(int(low)) + F.pmod(draw_bits(seed, row, tag), F.lit(span))).cast("long")


def uniform_unit(seed: int, row: Column, tag: str) -> Column:
    """A double uniform in [0, 1) with 53 bits of resolution."""
    return F.pmod(draw_bits(seed, row, tag), F.lit(_UNIT_BITS)).cast("double") / F.lit(float(_UNIT_BITS))


def uniform_index(seed: int, row: Column, tag: str, size: Column) -> Column:
    """An index uniform over ``0..size-1`` for a size known only at run time."""
    return F.pmod(draw_bits(seed, row, tag), size.cast("long"))


def choice(seed: int, row: Column, tag: str, values: list[str]) -> Column:
    """One of ``values``, each with the same probability."""
    index = uniform_int(seed, row, tag, 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)
