"""Document fingerprints by one-permutation MinHash, in DataFrame expressions.

Each shingle is hashed once. The hash's top bits name its bin, and the bin
keeps its smallest hash. Empty bins borrow from a filled one, found along a
probe sequence of their own (optimal densification). Only the lowest bits of
each bin are stored, and the estimate is corrected for chance agreement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stride.llm.mixing import SPACES

SHINGLE_WORDS = 5
BIN_BITS = 7        # the top bits of a hash name its bin
BINS = 1 << BIN_BITS
BITS = 8            # stored per bin; 8 bins fill a long
PROBES = 12
_BELOW = 64 - BIN_BITS
_BELOW_BIN = (1 << _BELOW) - 1
_PER_LONG = 64 // BITS


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _borrowed() -> str:
    """SQL for what bin ``j`` stores: its own value, or that of the first filled bin in a random order of its own.

    The first bins of the order come from a start and an odd stride. A text
    so short that all of them are empty has few filled bins, and the one
    whose hash with ``j`` is smallest gives the value.
    """
    starts = ",".join(str((j * 167 + 13) * 2654435761 % 4093 % BINS) for j in range(BINS))
    strides = ",".join(str((j * 59 + 7) * 2246822519 % 4091 % BINS | 1) for j in range(BINS))
    asked = ",".join(f"kept[(array({starts})[j] + {t} * array({strides})[j]) & {BINS - 1}]" for t in range(PROBES))
    last = "array_min(transform(given, g -> named_struct('h', xxhash64(j, g), 'g', g))).g"
    return f"coalesce(kept[j], {asked}, kept[{last}])"


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the packed fingerprint of column ``text`` (16 longs).

    Words are runs of anything but ASCII white space; a text of fewer than
    five words is one shingle; a null text, or one without words, has an
    empty fingerprint. Equal texts have equal fingerprints.

    The steps are columns of their own because Spark evaluates an array once
    per column, but once per element when a lambda contains its expression.
    """
    own = [F.col(f"`{c}`") for c in df.columns]
    row = F.struct(*own).alias("row")
    trimmed = F.btrim(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = df.select(row, F.split(trimmed, SPACES).alias("words"), (F.length(trimmed) > 0).alias("filled"))
    hashed = words.select("row", "filled", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    window = ", ".join(f"h[i + {k}]" for k in range(SHINGLE_WORDS))
    ends = ",".join(f"{_signed((j << _BELOW) | _BELOW_BIN)}L" for j in range(BINS))  # the largest hash of each bin: an empty one has no other
    binned = hashed.select("row", "filled", F.expr(f"""
        sort_array(concat(array({ends}),
            if(size(h) < {SHINGLE_WORDS}, array(xxhash64(h)),
               transform(sequence(0, greatest(size(h) - {SHINGLE_WORDS}, 0)), i -> xxhash64({window})))))""").alias("s"))
    least = binned.select("row", "filled", F.expr(f"filter(s, (x, i) -> i = 0 or shiftrightunsigned(x ^ s[i - 1], {_BELOW}) <> 0)").alias("m"))
    kept = least.select("row", "filled", F.expr(
        f"transform(m, x -> if((x & {_BELOW_BIN}L) = {_BELOW_BIN}L, null, x & {(1 << BITS) - 1}L))").alias("kept"))
    given = kept.select("row", "filled", "kept", F.expr(f"filter(sequence(0, {BINS - 1}), j -> kept[j] is not null)").alias("given"))
    packed = F.expr(f"""if(filled, transform(sequence(0, {BINS - 1}, {_PER_LONG}), b ->
        aggregate(sequence(b, b + {_PER_LONG - 1}), 0L, (a, j) -> shiftleft(a, {BITS}) | {_borrowed()})), array())""")
    return given.select(*[F.col("row").getField(c).alias(c) for c in df.columns], packed.alias(name))


def fingerprint_text(packed: Column) -> Column:
    """A packed fingerprint in hexadecimal; empty for a text without words."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles of two fingerprint columns, 0 to 1.

    Bins that differ in their stored bits are counted in whole longs; of
    different bins, one in 2**BITS agrees by chance, which is taken off.
    Two empty fingerprints are alike, an empty and a filled one are not.
    """
    chance = 1 / (1 << BITS)
    low = int("01" * _PER_LONG, 16)
    folded = " | ".join(f"shiftrightunsigned(x, {k})" for k in range(BITS))
    differing = F.expr(f"""aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, x) ->
        n + bit_count(({folded}) & {low}L))""")
    estimate = (1 - differing / BINS - chance) / (1 - chance)
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(F.greatest(F.lit(0.0), estimate)))
