"""Shared steps of the operators: reading, staging, and slicing Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import stage
from feedloom.sources.tables import read_table

# The six ASCII white-space characters; words are runs of anything else.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """The columns an operator works on, ``doc_id``, ``text`` and ``more``; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *more)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``__row``, a key that tells even identical rows apart and stays the same on every read.

    Rows of Parquet files are known by file and position. Any other input is
    staged first, since its row order may change when it is computed again.
    Rows that have the key already keep it.
    """
    if "__row" in docs.columns:
        return docs
    key = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    try:
        return docs.withColumn("__row", key)
    except AnalysisException:
        return stage(docs, "numbered-rows").withColumn("__row", key)


def join_groups(rows: DataFrame, groups: DataFrame, group: str, spread: int = 32) -> DataFrame:
    """Left join of ``groups``, a row per value of its column ``of``, to ``rows`` by their column ``group``.

    Each row of ``groups`` is repeated ``spread`` times and the rows are dealt
    among the repeats, so one group with much of the table fills no single task.
    """
    dealt = rows.withColumn("__deal", F.pmod(F.monotonically_increasing_id(), F.lit(spread)))
    repeated = groups.withColumn("__of_deal", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)).cast("array<long>")))
    same = F.col(group).eqNullSafe(F.col("of")) & (F.col("__deal") == F.col("__of_deal"))
    return dealt.join(repeated, same, "left").drop("__deal", "__of_deal", "of")


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add each row's place ``at`` (from 0, by ``order``) in its group and the group's ``total`` of rows.

    ``group`` must not be null. Rows are dealt by range over group and order,
    so a large group spreads over many tasks; only the runs, one for each
    group in a partition, are summed up in order.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = stage(ordered.withColumns({"__part": F.spark_partition_id(), "__line": F.monotonically_increasing_id()}), "numbered")
    runs = ordered.groupBy(group, "__part").agg(F.min("__line").alias("__first"), F.count("*").alias("__many"))
    all_runs = Window.partitionBy(group)
    earlier = all_runs.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__many").over(earlier), F.lit(0)) - F.col("__first")
    runs = runs.select(group, "__part", before.alias("__shift"), F.sum("__many").over(all_runs).alias("total"))
    at = (F.col("__line") + F.col("__shift")).alias("at")
    return ordered.join(runs, [group, "__part"]).select(*rows.columns, at, "total")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` (or one row) in each."""
    for batch in batches:
        start, held = 0, 0
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        if sizes.sum() <= max_bytes:
            if batch.num_rows:
                yield batch
            continue
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        yield batch.slice(start)
