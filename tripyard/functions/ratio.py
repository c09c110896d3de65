"""Division that is safe under ANSI mode."""

from pyspark.sql import Column, functions as F


def safe_ratio(numerator, denominator, default: float = 0.0) -> Column:
    """``numerator / denominator`` as double, ``default`` when the denominator is 0 or null."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(float(default)))
