"""Numeric helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 0) -> Column:
    """Round half to even on the decimal value nearest the double, as NumPy
    and DuckDB's round_even do: 1.015 -> 1.01, 8.345 -> 8.35 at two places.

    ``bround`` works on the exact binary value and ``round`` rounds half up,
    so neither matches; scaling and ``rint`` does.
    """
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
