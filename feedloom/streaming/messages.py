"""Streaming ingestion and aggregation of the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedloom.functions.times import feed_time, utc_date
from feedloom.operators.merge import merge_stored, read_merged
from feedloom.plans.messages import message_table

FILES_A_DAY = 8  # of the first deliveries that a micro-batch adds to a fetch day


def _start(writer, trigger_once: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def ingest_messages(stream: DataFrame, table_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append the shaped message table to ``table_path``: every row once, repeats kept."""
    writer = (
        message_table(stream)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger_once)


def dedup_messages(
    stream: DataFrame,
    table_root: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep only the first delivery of each message id (earliest ``fetched_at``).

    Spark's state store keeps each id's first delivery, and the times of the
    first and the last micro-batch that had it. A micro-batch yields the ids
    that it had rows of; those whose two times are equal are new, and are
    written under ``batch=<id>/fetch_day=<day>``. So a batch costs what it
    holds, not what came before, and an id is remembered for good. Each day's
    rows are gathered in at most ``FILES_A_DAY`` files, however many tasks
    keep the state. A replayed
    batch has the state and the time of its first try and overwrites its own
    folder, so a restart never emits an id twice. The result does not depend
    on how rows are split into batches, given the feed arrives in
    ``fetched_at`` order. Read the table with :func:`read_first_deliveries`.
    """
    delivery = F.struct("fetched_at", "createdAt", "senderId", "receiverId", "message")
    batch_time = F.col("batch_time")
    firsts = (
        stream.withColumn("batch_time", F.current_timestamp())  # one value for all rows of a micro-batch
        .groupBy(F.col("id").alias("msgId"))
        .agg(F.min(delivery).alias("first"), F.min(batch_time).alias("since"), F.max(batch_time).alias("latest"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("since") == F.col("latest")).select("msgId", "first.*")
        fresh = fresh.withColumns({"createdAt": feed_time("createdAt"), "fetch_day": utc_date("fetched_at")})
        gathered = fresh.repartition("fetch_day", F.pmod(F.xxhash64("msgId"), F.lit(FILES_A_DAY)))
        gathered.write.mode("overwrite").partitionBy("fetch_day").parquet(f"{table_root}/batch={batch_id}")

    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger_once)


def read_first_deliveries(spark: SparkSession, table_root: str) -> DataFrame:
    """The deduplicated message table written by :func:`dedup_messages`."""
    return spark.read.parquet(table_root).select(
        "msgId", "createdAt", "message", "senderId", "receiverId", "fetched_at"
    )


def count_by_sender(stream: DataFrame, table_root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running message counts per sender, repeats included; null senders form one row.

    The aggregation state lives in the checkpoint. Each micro-batch merges
    the counts it changed into the table in ``table_root``; counts only grow,
    so the greatest is the latest, and a replayed batch changes nothing. Read
    the table with :func:`read_sender_counts`.
    """
    counts = stream.groupBy("senderId").agg(F.count(F.lit(1)).alias("messages"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: merge_stored(batch, table_root, "senderId", ["messages"]))
    )
    return _start(writer, trigger_once)


def read_sender_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest running count of every sender."""
    return read_merged(spark, table_root, StructType().add("senderId", "string").add("messages", "long"))


def daily_counts(
    stream: DataFrame, table_path: str, checkpoint: str, lateness: str = "3 days", trigger_once: bool = True
) -> StreamingQuery:
    """Messages per UTC day of sending, each day written once the watermark passes it.

    The event time is the parsed ``createdAt``; rows without a readable
    time, or dated after their own delivery, carry no usable event time and
    are left out. Rows arriving more than ``lateness`` behind the latest
    event time seen are dropped by the watermark, which is what lets each
    day be finalised and its state freed.
    """
    events = (
        stream.select(feed_time("createdAt").alias("sent_at"), "fetched_at")
        .where(F.col("sent_at").isNotNull() & (F.col("sent_at") <= F.col("fetched_at")))
        .withWatermark("sent_at", lateness)
    )
    counts = events.groupBy(F.window("sent_at", "1 day")).agg(F.count(F.lit(1)).alias("msg_cnt"))
    out = counts.select(utc_date(F.col("window.start")).alias("day"), "msg_cnt")
    writer = (
        out.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger_once)


def parse_responses_stream(
    stream: DataFrame, records_root: str, quarantine_root: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Parse message-endpoint replies as they arrive; invalid bodies go to the quarantine output.

    Each micro-batch writes its records and quarantined bodies under
    ``batch=<id>`` of the two outputs; a replayed batch overwrites them.
    """
    from feedloom.sources.feeds import parse_feed

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch, "messages")
        parsed.records.write.mode("overwrite").parquet(f"{records_root}/batch={batch_id:010d}")
        parsed.quarantine.write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id:010d}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger_once)
