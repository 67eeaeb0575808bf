"""Keeping a stored current-user table up to date, one fetch day at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from feedloom.operators.merge import merge_stored, read_merged
from feedloom.plans._sql import feed_time_sql
from feedloom.plans.users import user_table
from feedloom.session import fresh_dir
from feedloom.sources.feeds import land_days, landed_day
from feedloom.sources.schemas import USER_RECORD
from feedloom.sources.tables import user_records

KEY = "userId"
ORDER = ("updatedAt", "fetched_at")


def merge_users(updates: DataFrame, table: str) -> None:
    """Merge user records into the current-user table stored at ``table``."""
    merge_stored(user_table(updates), table, KEY, ORDER)


def read_current_users(spark: SparkSession, table: str) -> DataFrame:
    """The current-user table: one row per user; without rows if none has been merged yet."""
    delivered = StructType([*USER_RECORD.fields, StructField("fetched_at", TimestampType())])
    return read_merged(spark, table, user_table(spark.createDataFrame([], delivered)).schema)


def merge_by_fetch_day(records: DataFrame, work_root: str) -> DataFrame:
    """Merge each UTC fetch day's records into the stored table, in day order; return the final table."""
    landing, table = f"{work_root}/by_fetch_day", f"{work_root}/table"
    for day in land_days(records, landing):
        merge_users(landed_day(records, landing, day), table)
    return read_current_users(records.sparkSession, table)


def user_current_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored current-user table after merging every fetch day of the user feed."""
    return merge_by_fetch_day(user_records(spark, folder), fresh_dir(spark, "current-users"))


USER_CURRENT_MERGE_SQL = f"""
WITH u AS (SELECT id AS userId, {feed_time_sql('createdAt')} AS createdAt, {feed_time_sql('updatedAt')} AS updatedAt,
                  {feed_time_sql('birthDate')} AS birthDate, firstName, lastName, email, address, zipCode, city, country,
                  profile, subscription, fetched_at FROM user_records),
r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY updatedAt DESC, fetched_at DESC, createdAt DESC NULLS LAST,
                  birthDate DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST, email DESC NULLS LAST,
                  address DESC NULLS LAST, zipCode DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST) AS rn
      FROM u WHERE updatedAt IS NOT NULL)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""
