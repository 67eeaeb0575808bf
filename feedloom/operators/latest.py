"""Keeping the latest version of each key, and the first delivery of each record."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order_by: str) -> DataFrame:
    """Rows whose ``order_by`` equals the greatest non-null value of their key.

    All tied rows stay, exact repeats included; rows with a null ``order_by``
    never survive, so a key whose values are all null vanishes. Null keys
    form one group. Applying it twice changes nothing.

    Plan: a partial-then-final aggregate finds the greatest value per key
    (map-side combine, so a hot key costs one row per task), then a left
    semi join on (key, value) keeps the matching rows. Hashing on the pair
    spreads the versions of a hot key over many tasks, unlike a window
    partitioned by the key alone; adaptive execution broadcasts the
    per-key table when it is measured small enough and splits skewed
    partitions otherwise.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = [f"__key{i}" for i in range(len(keys))]
    best = (
        df.where(F.col(order_by).isNotNull())
        .groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)])
        .agg(F.max(order_by).alias("__best"))
    )
    cond = [df[k].eqNullSafe(best[a]) for k, a in zip(keys, aliases)]
    cond.append(df[order_by] == best["__best"])
    return df.join(best, reduce(lambda a, b: a & b, cond), "left_semi")


def first_delivery(
    df: DataFrame, key: str, delivered_at: str, columns: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the values of its earliest delivery.

    Returns ``key``, ``delivered_at`` and ``columns``, taken from the row
    with the least ``delivered_at``. Copies delivered at the same time are
    expected to be equal; if they differ, the least row in column order is
    taken, so the result is deterministic.

    The reduction is an aggregate of ``min(struct(...))``: it combines
    map-side, so repeated deliveries of a hot key shuffle as one row per
    task, and it never collects a group.
    """
    carried = [c for c in columns if c not in (key, delivered_at)]
    picked = (
        df.groupBy(key)
        .agg(F.min(F.struct(F.col(delivered_at).alias("__at"), *[F.col(c) for c in carried])).alias("__first"))
    )
    return picked.select(
        key,
        F.col("__first.__at").alias(delivered_at),
        *[F.col(f"__first.{c}").alias(c) for c in carried],
    )
