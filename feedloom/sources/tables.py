"""Reading the raw feed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder`` (``folder/name.parquet``).

    Column pruning and filter pushdown reach the scan, since callers select
    and filter lazily on the returned DataFrame.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def user_records(spark: SparkSession, folder: str) -> DataFrame:
    """User records as delivered by the users feed: one row per version and fetch."""
    return read_table(spark, folder, "user_records")


def message_records(spark: SparkSession, folder: str) -> DataFrame:
    """Message records as delivered by the messages feed, repeats included."""
    return read_table(spark, folder, "message_records")


def feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per HTTP request made to the feed API, with its reply."""
    return read_table(spark, folder, "feed_responses")


def vault_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Encryption keys: name, URL-safe base64 key, purpose, creation and retirement."""
    return read_table(spark, folder, "vault_keys")
