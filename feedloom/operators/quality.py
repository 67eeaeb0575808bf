"""Generic data-quality checks: null counts and repeated keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """One row with, for each ``name -> column``, the number of null values.

    All checks share one scan and one partial-then-final aggregate. Empty
    text is not null.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(name) for name, c in checks.items()])


def duplicate_keys(df: DataFrame, keys: str | Sequence[str], count_name: str) -> DataFrame:
    """One row per key value occurring in two or more rows, with its row count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: the table's row count and the column's nulls.

    Each table is scanned once: a single aggregate counts rows and nulls of
    every column, and a ``stack`` turns that one row into one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
        )
        pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(cols))
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col("__rows").alias("rows"),
                F.expr(f"stack({len(cols)}, {pairs}) as (column_name, nulls)"),
            ).select("table_name", "column_name", "rows", "nulls")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
