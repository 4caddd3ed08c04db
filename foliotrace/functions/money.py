"""Exact arithmetic for amounts that are stored as doubles.

A sum of doubles depends on row order, and therefore on partitioning. The difference is enough to move
a client across a risk threshold, so amounts are summed as decimals and cast back to doubles only on
output. The helpers return SQL strings because they are shared by the DataFrame operators and the
registered SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide


def to_decimal_sql(amount: str, digits: int = 15) -> str:
    """Build a SQL cast to a scale-6 decimal. Non-finite amounts become null; over ``digits`` integer digits raises."""
    overflow_error = (
        f"raise_error(concat('An amount has more than {digits} digits: ', {amount}))"
    )
    decimal_expr = (
        f"coalesce(try_cast({amount} AS DECIMAL({digits + 6}, 6)), {overflow_error})"
    )
    return f"CASE WHEN abs({amount}) < double('Infinity') THEN {decimal_expr} END"


def rounded_ratio_sql(part: str, total: str) -> str:
    """Build SQL for ``part / total`` rounded half away from zero to two decimal places; null if ``total`` is 0.

    Decimal division already rounds, so the remainder is subtracted first to avoid double rounding.
    """
    numerator = f"(abs({part}) * 200 + abs({total}))"
    denominator = f"nullif(abs({total}) * 2, 0)"
    hundredths = f"({numerator} - {numerator} % {denominator}) / {denominator}"
    return (
        f"CAST({hundredths} * if(({part} < 0) = ({total} < 0), 1, -1) AS DOUBLE) / 100"
    )


def ratio_exceeds_sql(part: str, total: str, threshold: float) -> str:
    """Build SQL that checks ``part / total > threshold`` without dividing. Never true if ``total`` is 0 or null."""
    return f"sign({part} - {total} * {threshold:.6f}BD) * sign({total}) > 0"


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as an unrounded double, or null if ``total`` is 0 or null."""
    return try_divide(part.cast("double") * 100, total.cast("double"))
