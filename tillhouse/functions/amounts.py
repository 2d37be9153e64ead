"""Arithmetic on monetary amounts, counts and discounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from tillhouse.schemas import MONEY

# The promotion type for fixed-amount discounts. All other types, including null, are percentage discounts.
FIXED_SUM_TYPE = 1


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def gross() -> Column:
    """Return a line item's amount including tax, or null if the net value or tax is null."""
    return expr("netval + tax")


def zero_if_null(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(column))


def sum_money(column: Column | str) -> Column:
    return sum_or_zero(column).cast(MONEY)


def add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two columns with SUM semantics: ignore a null operand, and return null only if both are null."""
    return coalesce(left + right, left, right)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide without rounding, returning null for a null operand or a zero divisor."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def is_fixed_sum() -> Column:
    return col("promo_type").eqNullSafe(FIXED_SUM_TYPE)


def truncated_discount_rate() -> Column:
    """Return the rate that the store report applies to the gross amount for a percentage promotion.

    The report uses integer division by 100, so 20 percent gives a rate of 0 and
    230 percent gives a rate of 2.
    """
    return expr("discount div 100")


def percent_of(percentage: Column | str, amount: Column | str) -> Column:
    """Compute a percentage of an amount without truncating the rate, exact to four decimal places."""
    return _to_column(amount) * _to_column(percentage) * expr("0.01BD")
