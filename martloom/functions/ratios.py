"""Safe division (null for a zero denominator) and rounding that tolerates floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    least,
    lit,
    log10,
    rint,
    signum,
    try_divide,
)

from martloom.functions.columns import ColumnOrName, as_column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1) -> Column:
    """Return ``numerator * scale / denominator``. Scaling first rounds only once, so equal fractions stay equal."""
    dividend = as_column(numerator).cast("double")
    return try_divide(dividend if scale == 1 else dividend * scale, denominator)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(part, whole, 100)


def change_pct(new: ColumnOrName, old: ColumnOrName) -> Column:
    return percent(as_column(new) - as_column(old), old)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Remove floating-point error before ranking a value or comparing it with a threshold.

    A rate that falls from 4/300 to 3/300 has dropped exactly 25%, but doubles give 25.000000000000004 or
    24.999999999999996. Rounding to 13 significant digits, with at most 12 decimal places, puts such values back on the
    threshold and makes large sums compare equal regardless of summation order.
    """
    value = as_column(value)
    scale = F.pow(
        10, 12 - floor(log10(least(greatest(F.abs(value), lit(1.0)), lit(1e12))))
    )
    return rint(value * scale) / scale


def rounded(value: ColumnOrName, digits: int = 0) -> Column:
    """Round half away from zero, including values that fall just short of half due to summation order.

    Avoids ``round``, which converts every value to a string and a BigDecimal and dominates the cost of wide marts.
    Adding 0.0 normalizes negative zero.
    """
    value, scale = as_column(value), 10.0**digits
    return rint(value * scale + signum(value) * 1e-7) / scale + 0.0
