"""Statistics of an ordered array column, computed per row without a shuffle.

Functions take the list, its sorted copy and its sum as separate columns so
that a caller computes each once and every statistic reads them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(arr: Column) -> Column:
    """Sum of an integer array as a long (0 for an empty array)."""
    return F.aggregate(arr, F.lit(0).cast("long"), lambda a, x: a + x.cast("long"))


def median(sorted_arr: Column) -> Column:
    """Exact median of a sorted array; the mean of the two middle values for an even count."""
    n = F.size(sorted_arr)
    half = F.floor(n / 2).cast("int")
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(n % 2 == 1, F.element_at(sorted_arr, half + 1).cast("double"))
        .otherwise((F.element_at(sorted_arr, half).cast("double")
                    + F.element_at(sorted_arr, half + 1).cast("double")) / 2.0)
    )


def std(arr: Column, arr_sum: Column) -> Column:
    """Sample standard deviation (two-pass); NULL for fewer than two values."""
    n = F.size(arr)
    m = arr_sum / n
    ss = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - m) * (x - m))
    return F.when(n > 1, F.sqrt(ss / (n - 1)))


def percentile(sorted_arr: Column, q: float) -> Column:
    """Linear interpolation at position q*(n-1) of a sorted array."""
    n = F.size(sorted_arr)
    pos = F.lit(q) * (n - 1)
    lo = F.floor(pos).cast("int")
    frac = pos - lo
    low = F.element_at(sorted_arr, lo + 1).cast("double")
    high = F.element_at(sorted_arr, F.least(lo + 2, n)).cast("double")
    return F.when(n > 0, low + (high - low) * frac)


def ordered_stats(arr: Column, sorted_arr: Column, arr_sum: Column, prefix: str,
                  with_count: bool = True, count_name: str | None = None) -> list[Column]:
    """count, min, max, first, last, median, sum and std of an ordered array.

    Every value is NULL when the array is empty.
    """
    n = F.size(arr)
    nonempty = n > 0
    out = []
    if with_count:
        out.append(F.when(nonempty, n.cast("long")).alias(count_name or f"{prefix}_count"))
    out += [
        F.when(nonempty, F.element_at(sorted_arr, 1).cast("long")).alias(f"{prefix}_min"),
        F.when(nonempty, F.element_at(sorted_arr, -1).cast("long")).alias(f"{prefix}_max"),
        F.when(nonempty, F.element_at(arr, 1).cast("long")).alias(f"{prefix}_first"),
        F.when(nonempty, F.element_at(arr, -1).cast("long")).alias(f"{prefix}_last"),
        median(sorted_arr).alias(f"{prefix}_median"),
        F.when(nonempty, arr_sum).alias(f"{prefix}_sum"),
        std(arr, arr_sum).alias(f"{prefix}_std"),
    ]
    return out
