"""Overflow-safe sums and zero-safe division for counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type for summing 64-bit counters, wide enough to avoid overflow for any number of matches.
WIDE_DECIMAL = "decimal(38,0)"


def safe_divide(dividend: Column, divisor: Column, exact: bool = False) -> Column:
    """Return the quotient as a double (19-place decimal if ``exact``), or 0 for a zero divisor."""
    if exact:
        quotient = dividend.cast("decimal(19,0)") / divisor.cast("decimal(19,0)")
    else:
        quotient = dividend.cast("double") / divisor.cast("double")
    return F.when(divisor == 0, 0).otherwise(quotient)


def decimal_sum(counter: Column | str) -> Column:
    """Aggregate a 64-bit counter into an exact decimal sum to avoid overflow."""
    return F.sum(
        (F.col(counter) if isinstance(counter, str) else counter).cast(WIDE_DECIMAL)
    )


def try_cast_bigint(total: Column) -> Column:
    """Cast an exact sum to bigint for output, returning null on overflow."""
    return total.try_cast("bigint")
