"""Column expressions for monetary amounts, ratios, exact rounding and row-wise arithmetic."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    call_function,
    coalesce,
    count,
    format_string,
    get,
    lit,
    shiftrightunsigned,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from tillwise.functions import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinities and NaN (which Spark orders above infinity) with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def to_decimal(value: ColumnOrName) -> Column:
    """Cast to decimal(28,2) so that sums are exact, rounding half away from zero.

    Non-finite values and values with more than 26 integer digits become null.
    """
    return finite_or_null(value).try_cast("decimal(28,2)")


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, digits: int, half_even: bool = False
) -> Column:
    """Return `percent` of two counts or monetary amounts, rounded to `digits` decimal places.

    Ties round away from zero, or to even if `half_even` is set. Rounding uses integer division because
    floating-point error could push the quotient across a rounding boundary. The result is left unrounded only if
    it is too large for a double to represent at the requested precision.
    """
    part, total = (as_column(value).cast("decimal(30,2)") for value in (part, total))
    divisor = when(total != 0, F.abs(total) * 2)
    dividend = F.abs(part) * (200 * 10**digits) + F.abs(total)
    quotient = call_function("div", dividend, divisor)
    if half_even:
        quotient = quotient - when(dividend % divisor == 0, quotient % 2).otherwise(0)
    rounded = when((part < 0) == (total < 0), quotient).otherwise(-quotient) / float(
        10**digits
    )
    unrounded = percent(part, total)
    return when(F.abs(unrounded) * 10**digits > 2.0**53, unrounded).otherwise(rounded)


def format_percent(value: ColumnOrName, digits: int = 2) -> Column:
    """Format a percentage with a fixed number of decimal places, e.g. `18.50%`."""
    return format_string(f"%.{digits}f%%", value)


def row_sum(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, map(as_column, columns))


def row_argmax(candidates: Mapping[str, ColumnOrName]) -> Column:
    """Return the label of the column with the largest value in each row. Ties resolve to the first label."""
    values = array(*candidates.values())
    return get(
        lit(list(candidates)),
        (array_position(values, array_max(values)) - 1).cast("int"),
    )


def sample_stddev(value: ColumnOrName) -> Column:
    """Return a group's sample standard deviation: null for a single value and exactly 0 for constant values.

    Merging partial aggregates can make `stddev_samp` return slightly more than 0 for constant values.
    """
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def hash_fraction(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1), unaffected by row order or task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
