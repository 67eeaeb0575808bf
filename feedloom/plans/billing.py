"""Questions about subscriptions as they are billed: double billing and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import feed_time, utc_month
from feedloom.operators.temporal import overlapping_pairs
from feedloom.plans._sql import current_users_sql, feed_time_sql
from feedloom.plans.users import _SUBS_SQL, current_users, subscription_table
from feedloom.sources.tables import user_records


def overlapping_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of one user's subscriptions that ran at the same time, to find double billing."""
    rows = subscription_table(current_users(user_records(spark, folder))).distinct()
    timed = rows.withColumns({"start": feed_time("startDate"), "end": feed_time("endDate")})
    first, second = F.col("first"), F.col("second")
    return overlapping_pairs(timed, "userId", "start", "end").select(
        first["userId"].alias("userId"),
        first["start"].alias("first_start"),
        second["start"].alias("second_start"),
        F.least(first["end"], second["end"]).alias("overlap_end"),
        (F.coalesce(first["amount"], F.lit(0.0)) + F.coalesce(second["amount"], F.lit(0.0))).alias("amount"),
    )


OVERLAPPING_SUBSCRIPTIONS_SQL = f"""
WITH {_SUBS_SQL},
t AS (SELECT *, row_number() OVER () AS n, {feed_time_sql('startDate')} AS s, {feed_time_sql('endDate')} AS e FROM (SELECT DISTINCT * FROM subs)),
r AS (SELECT * FROM t WHERE s IS NOT NULL AND (e IS NULL OR e > s))
SELECT a.userId, least(a.s, b.s) AS first_start, greatest(a.s, b.s) AS second_start, least(a.e, b.e) AS overlap_end,
       coalesce(a.amount, 0) + coalesce(b.amount, 0) AS amount
FROM r a JOIN r b ON a.userId = b.userId AND a.n < b.n AND a.s < coalesce(b.e, TIMESTAMP '9999-01-01') AND b.s < coalesce(a.e, TIMESTAMP '9999-01-01')
"""

SUBTOTAL_COLUMNS = ("country", "status", "month")


def subscription_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions, users and amounts by country, status and start month, with every subtotal and the total.

    ``grouped_by`` names the columns of a row's grouping, which tells a group
    without a value from a subtotal.
    """
    current = current_users(user_records(spark, folder))
    subs = current.select("userId", "country", F.explode("subscription").alias("s")).select("userId", "country", "s.*").distinct()
    cube = subs.withColumn("month", utc_month(feed_time("startDate"))).cube(*SUBTOTAL_COLUMNS)
    totals = cube.agg(
        F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in SUBTOTAL_COLUMNS]).alias("grouped_by"),
        F.count("*").alias("subscriptions"),
        F.count_distinct("userId").alias("users"),
        F.sum("amount").alias("amount"),
    )
    name = F.when(F.col("grouped_by") == "", "total").otherwise(F.col("grouped_by"))
    return totals.select(name.alias("grouped_by"), *SUBTOTAL_COLUMNS, "subscriptions", "users", "amount")


SUBSCRIPTION_SUBTOTALS_SQL = f"""
WITH {current_users_sql()},
e AS (SELECT DISTINCT userId, country, s.startDate, s.endDate, s.status, s.amount
      FROM (SELECT userId, country, unnest(subscription) AS s FROM cur)),
m AS (SELECT *, strftime({feed_time_sql('startDate')}, '%Y-%m') AS month FROM e)
SELECT CASE grouping(country, status, month) WHEN 0 THEN 'country+status+month' WHEN 1 THEN 'country+status' WHEN 2 THEN 'country+month'
            WHEN 3 THEN 'country' WHEN 4 THEN 'status+month' WHEN 5 THEN 'status' WHEN 6 THEN 'month' ELSE 'total' END AS grouped_by,
       country, status, month, count(*) AS subscriptions, count(DISTINCT userId) AS users, sum(amount) AS amount
FROM m GROUP BY CUBE (country, status, month)
"""
