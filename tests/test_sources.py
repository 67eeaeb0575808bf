"""Stored JSON documents, and the feed API as a data source."""

import datetime as dt
import os
from feedloom.sources.api import REPLIES, ask, register_feed_api


def test_api_source_gives_a_row_for_every_page(spark, scratch_dir):
    # Replies made up for the test, one of them a dropped connection.
    at = dt.datetime(2024, 1, 1, 2, tzinfo=dt.UTC)
    rows = [(1, "http://x/users", 1, at, 200, None, "[]"), (2, "http://x/users", 2, at, None, "timed out", None), (3, "http://x/users", None, at, 503, "busy", None)]
    spark.createDataFrame(rows, REPLIES).coalesce(1).write.parquet(f"{scratch_dir}/requests")
    register_feed_api(spark)
    source = spark.read.format("feed_api").option("requests", f"{scratch_dir}/requests")
    replies = source.option("transport", "recorded").load()
    assert replies.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, replies.select("fetch_id", "page", "status_code", "error", "body").collect())) == [
        (1, 1, 200, None, "[]"), (2, 2, None, "timed out", None), (3, None, 503, "busy", None)
    ]
    assert {r.requested_at.timestamp() for r in replies.collect()} == {at.timestamp()}


def test_a_failed_call_is_a_reply_without_a_status():
    def refuse(request):
        raise ConnectionResetError("reset")

    reply = ask({"fetch_id": 1, "endpoint": "http://x", "page": 2}, refuse)
    assert (reply["status_code"], reply["error"], reply["body"]) == (None, "reset", None)
    assert reply["requested_at"] is not None
