"""Exact arithmetic on monetary amounts.

Events store amounts as doubles that represent decimals: 19.99 means exactly 19.99. A sum of doubles
depends on task completion order and can round to the wrong cent, so amounts are summed as decimals
and only cast back to doubles at the end. Any residual that the decimal type cannot represent is
summed separately as a double, so every finite amount is included in full.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.columns import ColumnOrName, as_column

# SUM adds ten digits of precision, which gives exactly Spark's maximum of 38.
_AMOUNT = "decimal(28,10)"
_MEAN = "decimal(38,16)"
_MAX_UNITS = 1e17
# Relative tolerance below which a residual is floating-point error, as in a computed ratio.
_DOUBLE_NOISE = 1e-15


@dataclass(frozen=True)
class Amount:
    """A decimal (`exact`) plus a double residual (`rest`). Both are null for a missing amount.

    The residual is 0 unless the value has more than 18 integer digits or 10 fractional digits.
    """

    exact: Column
    rest: Column

    @classmethod
    def of(cls, number: ColumnOrName) -> Self:
        as_decimal = F.coalesce(as_column(number).try_cast(_AMOUNT), F.lit(0))
        as_double = finite_or_null(as_column(number).cast("double"))
        return cls(
            F.when(as_double.isNotNull(), as_decimal),
            as_double - as_decimal.cast("double"),
        )

    @classmethod
    def unpacked(cls, packed: ColumnOrName) -> Self:
        return cls(as_column(packed)["exact"], as_column(packed)["rest"])

    def packed(self) -> Column:
        """Pack both components into a struct column, to pass the amount between query steps."""
        return F.struct(self.exact.alias("exact"), self.rest.alias("rest"))

    def map(self, linear_fn: Callable[[Column], Column]) -> Self:
        """Apply a function that distributes over addition, such as a sum, a lag or scaling."""
        return Amount(linear_fn(self.exact), linear_fn(self.rest))

    def sum(self) -> Self:
        """Return the aggregate sum, or null if there are no non-null amounts."""
        return self.map(F.sum)

    def __add__(self, other: Self) -> Self:
        return Amount(self.exact + other.exact, self.rest + other.rest)

    def __sub__(self, other: Self) -> Self:
        return Amount(self.exact - other.exact, self.rest - other.rest)

    def is_decimal(self) -> Column:
        return F.abs(self.rest) <= _DOUBLE_NOISE * F.abs(self.exact.cast("double"))

    def value(self, digits: int | None = None) -> Column:
        """Return the amount as a double, optionally rounded to `digits` places (HALF_UP)."""
        as_double = self.exact.cast("double") + self.rest
        if digits is None:
            return as_double
        rounded_decimal = F.round(self.exact, digits).cast("double")
        return F.when(self.is_decimal(), rounded_decimal).otherwise(
            F.round(as_double, digits)
        )


def finite_or_null(amount: ColumnOrName) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(F.abs(amount) < float("inf"), as_column(amount))


def total(amount: ColumnOrName, digits: int | None = None) -> Column:
    """Return the aggregate sum as a double, optionally rounded to `digits` places."""
    return Amount.of(amount).sum().value(digits)


def mean(amount: ColumnOrName, digits: int | None = None) -> Column:
    """Return the aggregate mean as a double, optionally rounded to `digits` places."""
    summed = Amount.of(amount).sum()
    count = F.count(finite_or_null(amount))
    return average(summed, count) if digits is None else quotient(summed, count, digits)


def mean_percent(ratio: ColumnOrName, digits: int) -> Column:
    """Return the aggregate mean of a ratio as a percentage, rounded to `digits` places."""
    return percent(Amount.of(ratio).sum(), F.count(finite_or_null(ratio)), digits)


def average(summed: Amount, count: Column) -> Column:
    """Divide a sum by a count, returning an unrounded double, or null if the count is 0."""
    exact_mean = F.try_divide(summed.exact.try_cast(_MEAN), count).cast("double")
    return F.coalesce(
        F.when(summed.is_decimal(), exact_mean), F.try_divide(summed.value(), count)
    )


def quotient(
    dividend: Amount | ColumnOrName, divisor: Amount | ColumnOrName, digits: int
) -> Column:
    """Divide amounts, decimals or integers, rounding to `digits` places. Null if `divisor` is 0."""
    return _scaled_quotient(dividend, divisor, digits) / 10**digits


def percent(
    part: Amount | ColumnOrName, whole: Amount | ColumnOrName, digits: int = 2
) -> Column:
    """Return 100 * part / whole, rounded to `digits` places, or null if `whole` is 0."""
    return _scaled_quotient(part, whole, digits + 2) / 10**digits


def _scaled_quotient(
    dividend: Amount | ColumnOrName, divisor: Amount | ColumnOrName, digits: int
) -> Column:
    """Return the quotient in whole units of 10^-digits, rounding half away from zero.

    Decimal division can round 0.00499999999999 up to 0.005, causing double rounding. Integer
    division truncates instead, and truncating with one extra digit never changes the rounded value.
    """
    dividend, divisor = (
        (
            operand
            if isinstance(operand, Amount)
            else Amount(as_column(operand), F.lit(0.0))
        )
        for operand in (dividend, divisor)
    )
    scaled_divisor = F.nullif(divisor.exact, F.lit(0)) * Decimal(1).scaleb(-digits - 1)
    tenths = F.call_function("div", dividend.exact, scaled_divisor)
    units = F.call_function("div", F.round(tenths, -1), F.lit(10))
    unrounded = F.try_divide(dividend.value(), divisor.value()) * 10**digits
    use_exact = (
        dividend.is_decimal() & divisor.is_decimal() & (F.abs(unrounded) < _MAX_UNITS)
    )
    return F.when(use_exact, units).otherwise(F.round(unrounded))
