"""Coordinate rounding for the station dimension."""

from pyspark.sql import Column, functions as F


def round_coordinate(col, places: int = 4) -> Column:
    """Round half to even on the scaled double: ``rint(x * 10^p) / 10^p``.

    This is the rounding NumPy applies, so positions on the 4-decimal grid
    compare equal to the unrounded trip coordinates that lie on it. Null stays
    null.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
