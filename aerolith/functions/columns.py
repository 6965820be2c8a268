"""Column expressions shared by jobs. All are built-in Spark SQL functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def relative_gap(planned: str | Column, actual: str | Column) -> Column:
    """``(planned - actual) / actual``; NULL when ``actual`` is 0 or either is NULL.

    ``try_divide`` keeps ANSI mode on for everything else while a zero
    divisor yields NULL instead of failing the job.
    """
    return F.try_divide(_c(planned) - _c(actual), _c(actual))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``, NULL for a zero or NULL denominator."""
    return F.try_divide(_c(numerator), _c(denominator))


def epoch_nanos_to_timestamp(col: str) -> Column:
    """Event time from epoch nanoseconds, by integer division to microseconds.

    Going through a double would round about one value in eight to the
    neighbouring microsecond, so the division stays on longs.
    """
    return F.timestamp_micros(F.expr(f"`{col}` div 1000"))


def date_from_parts(year: str, month: str, day: str) -> Column:
    """A DATE from three integer columns; NULL when they form no valid date."""
    return F.try_make_timestamp_ntz(
        F.col(year), F.col(month), F.col(day), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and key columns.

    It depends only on the seed and the key values, never on partitioning or
    row order, so reruns select the same rows and another seed selects others.
    """
    h = F.xxhash64(F.lit(seed), *[_c(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
