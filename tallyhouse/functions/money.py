"""Exact sums, ratios and formatting for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.config import HOME_COMMODITY
from tallyhouse.functions.columns import ColumnOrName, to_column
from tallyhouse.schemas import TOTAL_TYPE


def or_zero(amount: ColumnOrName) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName = "amount", where: Column | None = None) -> Column:
    """Sum the amounts over rows matching `where`, returning null if there are none."""
    return F.sum(amount if where is None else F.when(where, to_column(amount))).cast(
        TOTAL_TYPE
    )


def sum_or_zero(amount: ColumnOrName = "amount", where: Column | None = None) -> Column:
    """Sum the amounts over rows matching `where`, returning 0 if there are none."""
    return or_zero(total(amount, where))


def sum_amounts(amounts: ColumnOrName) -> Column:
    """Sum an array of amounts, skipping nulls."""
    return F.aggregate(
        amounts,
        F.lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: F.coalesce((acc + amount).cast(TOTAL_TYPE), acc),
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the quotient as decimal(28, scale), rounded half away from zero, or null for a zero denominator.

    Spark rounds the quotient of high-precision decimals to six places, so double rounding would turn
    2.4499996 into 2.5. Subtracting the remainder first makes the division exact.
    """
    numerator = to_column(numerator)
    denominator = to_column(denominator)
    divisor = F.abs(denominator) * 2
    dividend = F.abs(numerator) * (2 * 10**scale) + F.abs(denominator)
    unscaled = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        "decimal(30,0)"
    )
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (
        unscaled * F.when((numerator < 0) == (denominator < 0), unit).otherwise(-unit)
    ).cast(f"decimal(28,{scale})")


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount in journal notation, such as $-5.00. Null becomes an empty string."""
    return F.coalesce(
        F.concat(
            F.lit(HOME_COMMODITY), to_column(amount).cast(TOTAL_TYPE).cast("string")
        ),
        F.lit(""),
    )


def format_fixed(number: ColumnOrName, mask: str) -> Column:
    """Format a number using a mask such as 99999.99, with no padding or leading zero.

    If the integer part overflows the mask, each 9 in the mask is rendered as #.
    """
    integer_part, _, fraction_part = mask.partition(".")
    if (
        not integer_part
        or not fraction_part
        or set(integer_part + fraction_part) != {"9"}
    ):
        raise ValueError(f"a mask is nines, a point and nines, not {mask!r}")
    rounded = to_column(number).cast(f"decimal(38,{len(fraction_part)})")
    digits = F.regexp_replace(F.abs(rounded).cast("string"), r"\A0", "")
    formatted = F.when(F.length(digits) > len(mask), mask.replace("9", "#")).otherwise(
        digits
    )
    return F.concat(F.when(rounded < 0, "-").otherwise(""), formatted)
