"""Joins by time: the state that was valid at an event, and intervals that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bin(time: str | Column, days: int) -> Column:
    """The number of the stretch of ``days`` days that an instant falls in."""
    return F.floor(F.unix_micros(time) / F.lit(days * 86_400_000_000))


def as_of_join(events: DataFrame, states: DataFrame, key: str, at: str, since: str, bin_days: int = 1) -> DataFrame:
    """Add to each event the ``state`` of its key that was the latest one at or before the event.

    ``states`` has the column ``key``, the instant ``since`` from which a state
    holds (one state for a key and instant), and further columns, which
    become the fields of ``state``. It is null where an event has no key or
    time, or comes before the key's first state. Both inputs keep all rows.

    Events and states are ordered within a key and a stretch of ``bin_days``
    days, so a key with many events fills no single task. What held when a
    stretch began comes from a narrow table with a row per key and stretch.
    """
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    held = F.struct(*[c for c in states.columns if c not in (key, since)])
    changes = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("__key"), _bin(since, bin_days).alias("__bin"), F.col(since).alias("__at"), held.alias("__state")
    )
    asked = events.where(usable).select(
        F.col(key).alias("__key"), _bin(at, bin_days).alias("__bin"), F.col(at).alias("__at"), F.struct("*").alias("__event")
    )
    by_key = Window.partitionBy("__key").orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    latest = changes.groupBy("__key", "__bin").agg(F.max_by("__state", "__at").alias("__state"))
    stretches = asked.select("__key", "__bin", F.lit(None).cast(latest.schema["__state"].dataType).alias("__state")).distinct()
    carried = (
        latest.unionByName(stretches)
        .groupBy("__key", "__bin").agg(F.first("__state", ignorenulls=True).alias("__state"))
        .select("__key", "__bin", F.last("__state", ignorenulls=True).over(by_key).alias("__state"))
        .where(F.col("__state").isNotNull())
    )
    # In a stretch's order: what it began with, then each change before the events of the same instant.
    rows = (
        carried.withColumn("__turn", F.lit(0))
        .unionByName(changes.withColumn("__turn", F.lit(1)), allowMissingColumns=True)
        .unionByName(asked.withColumn("__turn", F.lit(2)), allowMissingColumns=True)
    )
    order = Window.partitionBy("__key", "__bin").orderBy(F.asc_nulls_first("__at"), "__turn")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("state", F.last("__state", ignorenulls=True).over(so_far)).where("__turn = 2").select("__event.*", "state")
    without = events.where(~usable).withColumn("state", F.lit(None).cast(found.schema["state"].dataType))
    return found.unionByName(without)


def overlapping_pairs(intervals: DataFrame, key: str, start: str, end: str, bin_days: int = 90) -> DataFrame:
    """Every pair of distinct rows of a key whose intervals share an instant, once, as ``first`` and ``second``.

    An interval holds from ``start`` up to, but not including, ``end``; a null
    end means for good, and one that ends no later than it starts never holds.
    ``first`` and ``second`` are rows as structs, the earlier start first.

    Two intervals overlap when the later one starts within the earlier one. So
    each row is looked up in the one bin of its start, among the rows that
    cover this bin; a pair is found once however many bins it shares, and a
    key with many intervals spreads over its bins.
    """
    holds = F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))
    # The row's own order: by start, then by all columns, so that equal starts have an order too.
    row = F.struct(F.col(start).alias("__start"), F.struct(*intervals.columns).alias("__row"))
    rows = intervals.where(holds).distinct().select(F.col(key).alias("__key"), start, end, row.alias("__ordered"))
    starts = rows.select("__key", _bin(start, bin_days).alias("__bin"), F.col("__ordered").alias("__later"))
    # Nothing starts after the last start, which bounds the bins of intervals without an end.
    last = starts.agg(F.max("__bin").alias("__last"))
    until = F.least(F.coalesce(_bin(end, bin_days), F.col("__last")), F.col("__last"))
    covers = rows.crossJoin(F.broadcast(last)).select(
        "__key", F.explode(F.sequence(_bin(start, bin_days), until)).alias("__bin"), F.col("__ordered").alias("__earlier")
    )
    first, second = F.col("__earlier.__row"), F.col("__later.__row")
    meets = (F.col("__earlier") < F.col("__later")) & (first[end].isNull() | (first[end] > F.col("__later.__start")))
    return covers.join(starts, ["__key", "__bin"]).where(meets).select(first.alias("first"), second.alias("second"))
