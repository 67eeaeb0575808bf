"""Splitting each key's events into sessions separated by long gaps, without one task per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``events``.

    A session starts at a key's first event and at every event more than
    ``gap_seconds`` after the previous one; a gap of exactly ``gap_seconds``
    stays in the session. Rows with a null key or time are ignored.

    Events are ordered within (key, time bucket) windows, so a key with a
    large share of all events is spread over one task per bucket instead of
    one task in total. A bucket's first event looks back to the last event
    of the key's previous non-empty bucket, and events before a bucket's
    first session start inherit the last start of earlier buckets; both
    lookups run on a per-(key, bucket) table of one row per active bucket.
    """
    us = F.unix_micros(F.col(ts))
    events = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("k"), F.col(ts).alias("t"), us.alias("us"), F.floor(us / F.lit(bucket_seconds * 1_000_000)).alias("b")
    )
    gap = F.lit(gap_seconds * 1_000_000)
    in_bucket = Window.partitionBy("k", "b").orderBy("us")
    local = events.withColumn("prev_us", F.lag("us").over(in_bucket))

    buckets = events.groupBy("k", "b").agg(F.max("us").alias("last_us"))
    across = Window.partitionBy("k").orderBy("b")
    buckets = buckets.withColumn("before_us", F.lag("last_us").over(across))

    marked = local.join(buckets.select("k", "b", "before_us"), ["k", "b"]).withColumn(
        "starts",
        F.when(F.col("prev_us").isNotNull(), (F.col("us") - F.col("prev_us")) > gap).otherwise(
            F.col("before_us").isNull() | ((F.col("us") - F.col("before_us")) > gap)
        ),
    )
    start_us = F.when(F.col("starts"), F.col("us"))
    marked = marked.withColumn(
        "local_start", F.max(start_us).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    last_starts = marked.groupBy("k", "b").agg(F.max(start_us).alias("last_start"))
    carried = last_starts.withColumn(
        "carried_start", F.last("last_start", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    ).select("k", "b", "carried_start")
    with_session = marked.join(carried, ["k", "b"]).withColumn(
        "session", F.coalesce("local_start", "carried_start")
    )
    return with_session.groupBy("k", "session").agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count(F.lit(1)).alias("events")
    ).select(F.col("k").alias(key), "session_start", "session_end", "events")
