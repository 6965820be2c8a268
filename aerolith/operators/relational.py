"""Row and column operations shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            exprs: dict[str, Column] | None = None) -> DataFrame:
    """Keep ``keep`` (all when None), drop ``drop`` and append ``exprs``."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    for name, expr in (exprs or {}).items():
        out = out.withColumn(name, expr)
    return out


def like_filter(df: DataFrame, column: str, pattern: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``column`` matches the SQL ``LIKE`` ``pattern`` (case-sensitive)."""
    out = df.where(F.col(column).like(pattern))
    return out.select(*keep) if keep else out


def drop_incomplete(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any (``how="any"``) or only (``"all"``) NULLs in ``subset``."""
    return df.na.drop(how=how, subset=list(subset) if subset else None)


def append_rows(*dfs: DataFrame, by_name: bool = True) -> DataFrame:
    """Concatenate rows, keeping duplicates; by name (missing columns NULL)
    or by position."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True) if by_name else out.union(d)
    return out


def apply_per_group(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Run an independent pandas function per group and stack the results.

    Each group is one task's Arrow batch, so use it for groups of bounded
    size (fits per carrier-year, per-block solves), not for a group that can
    hold a large share of all rows.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)
