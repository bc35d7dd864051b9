"""Exact monetary arithmetic, averages and human-readable byte sizes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    try_divide,
    when,
)

HUNDREDTH = Decimal("0.01")

# Byte size units, each 1024 times the previous one, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
SIZE_UNIT_THRESHOLD = 10240


def net_unit_price() -> Column:
    """Compute a line item's exact unit price after its percentage discount, or null if the discount is null."""
    return col("unit_price") * (1 - col("discount") * lit(HUNDREDTH))


def line_value() -> Column:
    """Compute a line item's exact amount after its discount, or null if the discount is null."""
    return col("quantity") * net_unit_price()


def rounded_sum(value: Column | str) -> Column:
    """Aggregate function: sum the values and round once to cents, half away from zero. Return 0 if there are none."""
    return coalesce(F.round(F.sum(value), 2), lit(0)).cast("decimal(38,2)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator)


def mean(column: str) -> Column:
    """Aggregate function: return the unrounded mean of a decimal column, which ``avg`` would limit to a fixed scale."""
    return safe_divide(F.sum(column), count(column))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient rounded once to two decimal places, half away from zero, or null if the denominator is 0.

    Integer division truncates to three decimal places, which avoids double rounding in the final cast.
    """
    thousandths = call_function("div", numerator * 1000, nullif(denominator, lit(0)))
    return (thousandths * lit(Decimal("0.001"))).cast("decimal(20,2)")


def format_bytes(size_bytes: Column) -> Column:
    """Format a byte count in the smallest unit whose rounded value is below 10240, such as ``10 kB``."""
    decimal_bytes = size_bytes.cast("decimal(20,0)")
    result = None
    for power, unit in reversed(list(enumerate(SIZE_UNITS))):
        value = (decimal_bytes / 1024**power).cast("decimal(20,0)")
        formatted = concat(value, lit(f" {unit}"))
        result = (
            formatted
            if result is None
            else when(F.abs(value) < SIZE_UNIT_THRESHOLD, formatted).otherwise(result)
        )
    return result
