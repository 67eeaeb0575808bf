"""Approximate answers in bounded memory, for dashboards over very large feeds.

Each question is one aggregate whose per-task state is a fixed-size sketch
(frequent items, HyperLogLog++, quantile summaries); sketches merge after
the shuffle, so no task ever holds a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from feedloom.functions.text import code_points
from feedloom.functions.times import feed_time, utc_date, utc_month
from feedloom.operators.replace import read_stored, replace_partitions
from feedloom.session import fresh_dir
from feedloom.sources.tables import message_records

# Relative standard deviation of the HyperLogLog++ distinct counts (1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def heavy_hitters(values: DataFrame, col: str, min_share: float = 0.01, items_tracked: int = 100_000) -> DataFrame:
    """Values holding at least ``min_share`` of the non-null rows, with estimated shares.

    A frequent-items sketch of ``items_tracked`` entries estimates each
    count within about ``3.5 / items_tracked`` of the total. Values are
    reported when their estimate reaches ``0.75 * min_share``, halfway
    between the share that must be reported and half of it, which must not
    be; at most ``2 / min_share`` values can qualify.
    """
    k = int(2 / min_share)
    sketch = values.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(items_tracked)).alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t"))
    return items.select(
        F.col("t.item").alias(col), (F.col("t.count") / F.col("n")).alias("est_share")
    ).where(F.col("est_share") >= F.lit(0.75 * min_share))


def approx_top_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Senders holding at least 1% of all messages (repeats included), with estimated shares."""
    return heavy_hitters(message_records(spark, folder).select("senderId"), "senderId")


def approx_daily_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per UTC day of sending."""
    m = message_records(spark, folder).select("senderId", feed_time("createdAt").alias("ts"))
    return (
        m.where(F.col("senderId").isNotNull() & F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("day"))
        .agg(F.approx_count_distinct("senderId", DISTINCT_RSD).cast("double").alias("approx_senders"))
    )


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users active as sender or receiver per UTC month."""
    m = message_records(spark, folder).select("senderId", "receiverId", feed_time("createdAt").alias("ts"))
    ids = m.where(F.col("ts").isNotNull()).select(
        utc_month("ts").alias("month"), F.explode(F.array("senderId", "receiverId")).alias("uid")
    )
    return (
        ids.where(F.col("uid").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("uid", DISTINCT_RSD).cast("double").alias("approx_users"))
    )


def message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length (code points) per UTC day."""
    m = message_records(spark, folder).select("message", feed_time("createdAt").alias("ts"))
    q = (
        m.where(F.col("message").isNotNull() & F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.percentile_approx(code_points("message"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
    )
    return q.select(
        "day",
        "messages",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# ------------------------------------------------- stored daily summaries

# 2^14 registers: distinct counts within about 0.8% (one standard deviation), in 16 KB a day.
SKETCH_SIZE = 14
SUMMARY = StructType([StructField("users", BinaryType()), StructField("day", DateType())])


def add_activity(messages: DataFrame, summaries: str) -> None:
    """Add a delivery of message records to the stored summaries, one sketch of active users per day of sending.

    Only days that the delivery touches are written again, late messages'
    days included. Adding a delivery again changes nothing.
    """
    sent = messages.select(F.explode(F.array("senderId", "receiverId")).alias("id"), utc_date(feed_time("createdAt")).alias("day"))
    active = sent.where(F.col("id").isNotNull() & F.col("day").isNotNull())
    new = active.groupBy("day").agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("users")).select("users", "day")
    stored = read_stored(messages.sparkSession, summaries, SUMMARY).withColumn("is_new", F.lit(False))
    both = stored.unionByName(new.withColumn("is_new", F.lit(True)))
    merged = both.groupBy("day").agg(F.hll_union_agg("users").alias("users"), F.bool_or("is_new").alias("touched"))
    replace_partitions(merged.where("touched").select("users", "day"), summaries, "day")


def active_users(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per day with a summary: estimated distinct users over each period of days that ends with it."""
    ends = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ago")
    spread = summaries.select("users", F.col("day").alias("sent"), ends).withColumn("day", F.date_add("sent", F.col("ago")))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("users")))).cast("double").alias(f"users_{n}d") for n in periods
    ]
    # The end of a period counts only if the day itself has a summary.
    return spread.groupBy("day").agg(F.bool_or(F.col("ago") == 0).alias("has_own"), *counts).where("has_own").drop("has_own")


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated daily, weekly and four-weekly active users, from daily summaries kept up to date by deliveries.

    The last fetch day is added by itself, as a daily job would, and all
    earlier ones before it in one go.
    """
    summaries = fresh_dir(spark, "active-users")
    messages = message_records(spark, folder)
    last = messages.agg(F.max(utc_date("fetched_at"))).first()[0]
    add_activity(messages.where(utc_date("fetched_at") < F.lit(last)), summaries)
    add_activity(messages.where(utc_date("fetched_at") == F.lit(last)), summaries)
    return active_users(read_stored(spark, summaries, SUMMARY))
