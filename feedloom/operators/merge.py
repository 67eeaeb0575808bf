"""Upserting records into a stored current-state table.

The table has a settled part with one row per key, and a part to which merges
add their updates. A merge costs what it brings and not what is stored: the
table is written anew only when the added rows outnumber the settled ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.operators.replace import read_stored, replace_partitions

SETTLED = "settled"
VERSION = "version"


def newest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order_by`` (nulls in the first column excluded).

    Rows that tie on every ``order_by`` column are expected to be copies;
    otherwise the greatest in column order is kept, so the pick is
    deterministic. The reduction is a ``max(struct(...))`` aggregate, which
    combines map-side: a hot key shuffles one row per task.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    best = (
        df.where(F.col(order_by[0]).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(f"`{c}`") for c in rest])).alias("__best"))
    )
    return best.select(key, *[F.col(f"__best.`{c}`").alias(c) for c in df.columns if c != key]).select(*df.columns)


def merge_current(stored: DataFrame | None, updates: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The stored table after upserting ``updates``: stale or late versions never win.

    A row replaces the stored one only when it is greater in ``order_by``;
    a row whose first order column is null never inserts or replaces.
    Merging the same updates twice changes nothing.
    """
    both = updates if stored is None else stored.unionByName(updates.select(*stored.columns))
    return newest_per_key(both, key, order_by)


def merge_stored(updates: DataFrame, path: str, key: str, order_by: Sequence[str]) -> None:
    """Merge ``updates`` into the table at ``path``.

    Repeating a merge, or merging older updates again, changes nothing. Read
    the table with :func:`read_merged`. Rows are stored as their key and a
    struct of the other columns that starts with ``order_by``, so the greatest
    struct of a key is its current row.
    """
    rest = [F.col(f"`{c}`") for c in updates.columns if c != key and c not in order_by]
    versions = updates.where(F.col(order_by[0]).isNotNull()).select(key, F.struct(*order_by, *rest).alias(VERSION))
    added = versions.withColumn(SETTLED, F.lit(False))
    added.write.mode("append").partitionBy(SETTLED).parquet(path)
    stored = read_stored(updates.sparkSession, path, added.schema)
    rows = {r[SETTLED]: r["count"] for r in stored.groupBy(SETTLED).count().collect()}
    if rows.get(False, 0) > rows.get(True, 0):
        replace_partitions(greatest_versions(stored).withColumn(SETTLED, F.lit(True)), path, SETTLED)
        # If the program stops before this, the added rows are merged twice, which changes nothing.
        updates.sparkSession.createDataFrame([], versions.schema).write.mode("overwrite").parquet(f"{path}/{SETTLED}=false")


def greatest_versions(stored: DataFrame) -> DataFrame:
    """One row per key of a stored table, whose first column is the key."""
    return stored.groupBy(stored.columns[0]).agg(F.max(VERSION).alias(VERSION))


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that :func:`merge_stored` keeps at ``path``; without rows if nothing has been merged yet."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    return greatest_versions(stored).select(stored.columns[0], f"{VERSION}.*").select(*schema.names)
