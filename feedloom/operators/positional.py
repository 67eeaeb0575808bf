"""Row positions and side-by-side alignment of unrelated results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import ensure_checkpoint_dir

POS = "pos"


def with_position(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Number rows 1..n in a total order, without moving all rows to one task.

    The sorted result is range-partitioned and checkpointed (range bounds
    are sampled, so positions must come from one fixed materialisation).
    Each row's position is its index within its partition plus the number
    of rows in earlier partitions; that offset table has one row per
    partition, so broadcasting it is bounded by the partition count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.withColumns({"__part": F.spark_partition_id(), "__id": F.monotonically_increasing_id()})
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__part", "__offset")
    index_in_part = F.col("__id") - F.shiftleft(F.col("__part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(POS, F.col("__offset") + index_in_part + F.lit(1))
        .drop("__part", "__id", "__offset")
    )


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; dates as yyyy-MM-dd, nulls as empty text."""
    return df.select(
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) if c != POS else F.col(POS) for c in df.columns]
    )


def side_by_side(frames: Sequence[tuple[DataFrame, Sequence[str | Column] | None]]) -> DataFrame:
    """Lay results next to each other by row position (see :func:`aligned`), ordered by it."""
    return aligned(frames).orderBy(POS).drop(POS)


def aligned(frames: Sequence[tuple[DataFrame, Sequence[str | Column] | None]]) -> DataFrame:
    """Join results by row position ``pos``, padding short ones with empty text.

    Each ``(frame, order_by)`` is fully ordered and numbered, its columns
    cast to text; the numbered frames are full-outer-joined on position.
    An ``order_by`` of None marks a frame known to hold exactly one row (a
    global aggregate), placed at position 1 without sorting. The result has
    as many rows as the longest input, in no order.
    """
    joined = None
    for frame, order_by in frames:
        if order_by is None:
            numbered = as_text(frame.withColumn(POS, F.lit(1).cast("long")))
        else:
            numbered = as_text(with_position(frame, order_by))
        joined = numbered if joined is None else joined.join(numbered, POS, "full")
    cols = [c for c in joined.columns if c != POS]
    return joined.select(POS, *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cols])
