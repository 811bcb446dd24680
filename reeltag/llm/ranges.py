"""Splitting an ordered column into ranges with about equally many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP = 64


def range_number(df: DataFrame, column: str, ranges: int) -> Column:
    """Number of the range of the whole-number ``column`` that a row falls into; null counts as the lowest.

    Equal values always share a range.  The bounds are quantiles of the column.
    """
    shares = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(column, shares, 100 * ranges)).first()[0] if shares else None
    bounds = sorted(set(found or []))
    # the search takes two short scans: one of every 64th bound, then one of the slice between two of those
    value = F.col(column)
    coarse = F.size(F.filter(F.lit(bounds[::_STEP]).cast("array<long>"), lambda b: value > b))
    first = F.greatest(coarse - 1, F.lit(0)) * _STEP
    fine = F.size(F.filter(F.slice(F.lit(bounds).cast("array<long>"), first + 1, _STEP), lambda b: value > b))
    return F.coalesce(first + fine, F.lit(0))
