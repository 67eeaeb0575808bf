"""Keeping the current user table up to date from the user feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.plans.current import merge_users


def current_users_stream(stream: DataFrame, table_root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into the stored current-user table.

    The version greatest in ``updatedAt``, then ``fetched_at``, wins; a null
    ``updatedAt`` never inserts or replaces. Merging a replayed batch again
    changes nothing, so restarts neither lose nor double anything. Read the
    table with :func:`feedloom.plans.current.read_current_users`.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: merge_users(batch, table_root)
    )
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()
