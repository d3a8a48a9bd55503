"""Deterministic random sampling.

Each draw is a hash of the seed, a salt and the row's keys. Unlike `rand(seed)`, it is
unaffected by partitioning, row order and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

_DOUBLE_BITS = 53


def uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Draw a uniform value in [0, 1). Draws that differ in seed, salt or any key are independent."""
    hash_value = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), *keys)
    return F.shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def sample_element(choices: ColumnOrName, draw: Column) -> Column:
    """Sample an array element using a uniform draw."""
    return F.get(choices, F.floor(draw * F.size(choices)).cast("int"))


def triangular_params(low: Column, high: Column, mode: Column) -> Column:
    """Precompute the parameters of a triangular distribution for repeated sampling.

    The bounds may be given in either order. A null mode defaults to their midpoint.
    """
    left = F.least(low, high)
    width = F.abs(high - low)
    mode_fraction = F.zeroifnull(
        F.try_divide(_peak_or_midpoint(low, high, mode) - left, width)
    )
    return F.struct(
        left.alias("left"), width.alias("width"), mode_fraction.alias("before_peak")
    )


def sample_triangular(params: Column, u1: Column, u2: Column) -> Column:
    """Sample the distribution defined by `triangular_params` using two independent uniform draws.

    Uses a weighted mean of the smaller and the larger draw (Stein and Keblis, "A new method to
    simulate the triangular distribution", 2009).
    """
    unit_sample = F.least(u1, u2) + params["before_peak"] * F.abs(u1 - u2)
    return params["left"] + params["width"] * unit_sample


def triangular_mean(low: Column, high: Column, mode: Column) -> Column:
    """Return the mean of a triangular distribution."""
    return (low + high + _peak_or_midpoint(low, high, mode)) / 3


def _peak_or_midpoint(low: Column, high: Column, mode: Column) -> Column:
    return F.coalesce(mode, (low + high) / 2)
