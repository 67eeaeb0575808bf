"""Reports: the analytics and quality answers side by side, and configured SQL suites."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.operators.positional import POS, aligned
from feedloom.operators.quality import duplicate_keys, null_counts, null_profile
from feedloom.plans._sql import feed_time_sql
from feedloom.plans.ingest import user_table_of
from feedloom.plans.messages import daily_message_counts, message_table
from feedloom.plans.users import (
    _SUBS_SQL,
    ATTRIBUTE_NULL_CHECKS,
    SUBSCRIPTION_NULL_CHECKS,
    USER_NULL_CHECKS,
    active_subscription_rows,
    attribute_table,
    current_subscription_rows,
    current_users,
    freemium_users,
    lonely_users,
    subscription_table,
    tied_user_ids,
)
from feedloom.session import fresh_dir
from feedloom.sinks.writers import CSV_OPTIONS, write_report
from feedloom.sources.tables import message_records, user_records

ANALYTICS_COLUMNS = ("msg_cnt", "createdAt_dt", "lonely_usrId", "actv_sub_cnt", "freemiuim_userId")
DQ_COLUMNS = (
    "null_zip_cnt",
    "msgId",
    "dup_msgId_cnt",
    "userId",
    "dup_usrId_cnt",
    "null_gendr_cnt",
    "null_income_cnt",
    "null_subs_amt_cnt",
    "null_subs_status_cnt",
    "null_city_cnt",
    "null_addr_cnt",
    "null_cntry_cnt",
)


def build_analytics_report(msg: DataFrame, user: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Messages per day, never-messaged users, active subscription rows and inactive senders, aligned by row position."""
    per_day = daily_message_counts(msg)
    return aligned(
        [
            (per_day, [F.desc("msg_cnt"), F.asc_nulls_last("createdAt_dt")]),
            (lonely_users(user, msg), ["lonely_usrId"]),
            (active_subscription_rows(subscriptions), None),
            (freemium_users(current_subscription_rows(subscriptions), msg), ["freemiuim_userId"]),
        ]
    ).select(POS, *ANALYTICS_COLUMNS)


def build_dq_report(user: DataFrame, attributes: DataFrame, subscriptions: DataFrame, msg: DataFrame) -> DataFrame:
    """The ten quality checks aligned by row position: three shared null-count scans and two repeated-key lists."""
    report = aligned(
        [
            (null_counts(user, USER_NULL_CHECKS), None),
            (duplicate_keys(msg.select("msgId"), "msgId", "dup_msgId_cnt"), ["msgId"]),
            (tied_user_ids(user), ["userId"]),
            (null_counts(attributes, ATTRIBUTE_NULL_CHECKS), None),
            (null_counts(subscriptions, SUBSCRIPTION_NULL_CHECKS), None),
        ]
    )
    return report.select(POS, *DQ_COLUMNS)


def _read_report(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five-column analytics CSV report and return it as stored."""
    current = current_users(user_records(spark, folder))
    msg = message_table(message_records(spark, folder))
    path = f"{fresh_dir(spark, 'reports')}/analytics_op/recent"
    write_report(build_analytics_report(msg, user_table_of(current), subscription_table(current)), path, order_by=POS)
    return _read_report(spark, path, ANALYTICS_COLUMNS)


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the twelve-column quality CSV report and return it as stored."""
    current = current_users(user_records(spark, folder))
    msg = message_table(message_records(spark, folder))
    path = f"{fresh_dir(spark, 'reports')}/dq_op/recent"
    write_report(
        build_dq_report(user_table_of(current), attribute_table(current), subscription_table(current), msg),
        path,
        order_by=POS,
    )
    return _read_report(spark, path, DQ_COLUMNS)


# ------------------------------------------------------------------ SQL suite


def quality_statements(view: str, checks: Mapping[str, str]) -> dict[str, str]:
    """A statement for each null check (result name: column) on ``view``."""
    return {name: f"SELECT count_if({column} IS NULL) AS {name} FROM {view}" for name, column in checks.items()}


def repeated_key_statement(view: str, key: str, name: str) -> str:
    return f"SELECT {key}, {name} FROM (SELECT {key}, count(*) AS {name} FROM {view} GROUP BY {key}) WHERE {name} > 1"


# The questions of both reports as SQL over the curated views. Days are UTC days.
STANDARD_SUITE = {
    "messages_per_day": """
        WITH sent AS (SELECT date_from_unix_date(unix_micros(createdAt) DIV 86400000000) AS createdAt_dt FROM messages)
        SELECT createdAt_dt, count(*) AS msg_cnt FROM sent GROUP BY ALL""",
    "users_never_messaged": """
        SELECT u.userId AS lonely_usrId FROM (SELECT DISTINCT userId FROM users) u
        WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.receiverId <=> u.userId)""",
    "active_subscription_count": "SELECT count_if(status = 'Active') AS actv_sub_cnt FROM subscriptions",
    "inactive_senders": """
        SELECT DISTINCT s.userId AS freemiuim_userId FROM latest_subscriptions s
        LEFT SEMI JOIN messages m ON m.senderId <=> s.userId WHERE s.status <> 'Active'""",
    **quality_statements("users", USER_NULL_CHECKS),
    **quality_statements("user_attributes", ATTRIBUTE_NULL_CHECKS),
    **quality_statements("subscriptions", SUBSCRIPTION_NULL_CHECKS),
    "duplicate_message_ids": repeated_key_statement("messages", "msgId", "dup_msgId_cnt"),
    "duplicate_user_ids": repeated_key_statement("users", "userId", "dup_usrId_cnt"),
}


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], queries: Mapping[str, str]) -> dict[str, DataFrame]:
    """Register ``tables`` as temp views and run each named query; results stay lazy, in order."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return {name: spark.sql(sql) for name, sql in queries.items()}


def curated_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The curated tables under the view names the configured suites use."""
    current = current_users(user_records(spark, folder))
    subs = subscription_table(current)
    return {
        "users": user_table_of(current),
        "user_attributes": attribute_table(current),
        "subscriptions": subs,
        "latest_subscriptions": current_subscription_rows(subs),
        "messages": message_table(message_records(spark, folder)),
    }


def suite_summary(results: Mapping[str, DataFrame]) -> DataFrame:
    """One row per suite query: its place, name, result rows and result columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("position"), F.lit(name).alias("query_name"), "rows", F.lit(", ".join(df.columns)).alias("columns")
        )
        for i, (name, df) in enumerate(results.items(), start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def named_sql_suite(spark: SparkSession, folder: str, queries: Mapping[str, str] = STANDARD_SUITE) -> DataFrame:
    """Run the configured suite over the curated views; summarise each lazy result."""
    return suite_summary(run_sql(spark, curated_views(spark, folder), queries))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in every column of the four curated tables, in one profile."""
    current = current_users(user_records(spark, folder))
    return null_profile(
        {
            "user": user_table_of(current),
            "user_attributes": attribute_table(current),
            "user_subscription": subscription_table(current),
            "msg": message_table(message_records(spark, folder)),
        }
    )


# Reference SQL (DuckDB): each answer numbered in its stated order, joined on position.
ANALYTICS_REPORT_SQL = f"""
WITH {_SUBS_SQL},
a1 AS (SELECT count(*) AS n, CAST({feed_time_sql('createdAt')} AS DATE) AS d FROM message_records GROUP BY 2),
a1p AS (SELECT row_number() OVER (ORDER BY n DESC, d ASC NULLS LAST) AS pos, CAST(n AS VARCHAR) AS msg_cnt,
               coalesce(CAST(d AS VARCHAR), '') AS createdAt_dt FROM a1),
t1 AS (SELECT DISTINCT userId FROM cur EXCEPT SELECT receiverId FROM message_records WHERE receiverId IS NOT NULL),
t1p AS (SELECT row_number() OVER (ORDER BY userId) AS pos, userId AS lonely_usrId FROM t1),
a2p AS (SELECT 1 AS pos, CAST(count(*) FILTER (WHERE status = 'Active') AS VARCHAR) AS actv_sub_cnt FROM subs),
t2 AS (SELECT DISTINCT userId FROM cursub WHERE status <> 'Active' INTERSECT SELECT senderId FROM message_records),
t2p AS (SELECT row_number() OVER (ORDER BY userId) AS pos, userId AS freemiuim_userId FROM t2),
p AS (SELECT pos FROM a1p UNION SELECT pos FROM t1p UNION SELECT pos FROM a2p UNION SELECT pos FROM t2p)
SELECT coalesce(a1p.msg_cnt, '') AS msg_cnt, coalesce(a1p.createdAt_dt, '') AS createdAt_dt,
       coalesce(t1p.lonely_usrId, '') AS lonely_usrId, coalesce(a2p.actv_sub_cnt, '') AS actv_sub_cnt,
       coalesce(t2p.freemiuim_userId, '') AS freemiuim_userId
FROM p LEFT JOIN a1p USING (pos) LEFT JOIN t1p USING (pos) LEFT JOIN a2p USING (pos) LEFT JOIN t2p USING (pos)
ORDER BY p.pos
"""

DQ_REPORT_SQL = f"""
WITH {_SUBS_SQL},
un AS (SELECT 1 AS pos, count(*) FILTER (WHERE zipCode IS NULL) AS z, count(*) FILTER (WHERE city IS NULL) AS c,
              count(*) FILTER (WHERE address IS NULL) AS a, count(*) FILTER (WHERE country IS NULL) AS k,
              count(*) FILTER (WHERE profile.gender IS NULL) AS g, count(*) FILTER (WHERE profile.income IS NULL) AS i FROM cur),
sn AS (SELECT 1 AS pos, count(*) FILTER (WHERE amount IS NULL) AS am, count(*) FILTER (WHERE status IS NULL) AS st FROM subs),
dm AS (SELECT row_number() OVER (ORDER BY id) AS pos, id AS msgId, count(*) AS n FROM message_records GROUP BY id HAVING count(*) > 1),
du AS (SELECT row_number() OVER (ORDER BY userId) AS pos, userId, count(*) AS n FROM cur GROUP BY userId HAVING count(*) > 1),
p AS (SELECT pos FROM un UNION SELECT pos FROM dm UNION SELECT pos FROM du)
SELECT coalesce(CAST(un.z AS VARCHAR), '') AS null_zip_cnt, coalesce(dm.msgId, '') AS msgId,
       coalesce(CAST(dm.n AS VARCHAR), '') AS dup_msgId_cnt, coalesce(du.userId, '') AS userId,
       coalesce(CAST(du.n AS VARCHAR), '') AS dup_usrId_cnt, coalesce(CAST(un.g AS VARCHAR), '') AS null_gendr_cnt,
       coalesce(CAST(un.i AS VARCHAR), '') AS null_income_cnt, coalesce(CAST(sn.am AS VARCHAR), '') AS null_subs_amt_cnt,
       coalesce(CAST(sn.st AS VARCHAR), '') AS null_subs_status_cnt, coalesce(CAST(un.c AS VARCHAR), '') AS null_city_cnt,
       coalesce(CAST(un.a AS VARCHAR), '') AS null_addr_cnt, coalesce(CAST(un.k AS VARCHAR), '') AS null_cntry_cnt
FROM p LEFT JOIN un USING (pos) LEFT JOIN dm USING (pos) LEFT JOIN du USING (pos) LEFT JOIN sn USING (pos)
ORDER BY p.pos
"""

_PROFILE_TABLES = {
    "user": ("cur", ["userId", "createdAt_ts", "updatedAt_ts", "birthDate_ts", "firstName", "lastName", "email", "address",
                     "zipCode", "city", "country", "fetched_at", "dom"]),
    "user_attributes": ("cur", ["userId", "profile.gender", "profile.isSmoking", "profile.profession", "profile.income"]),
    "user_subscription": ("subs", ["userId", "startDate", "endDate", "status", "amount"]),
    "msg": ("message_records", ["id", "mts", "message", "senderId", "receiverId", "fetched_at"]),
}
_PROFILE_NAMES = {
    "createdAt_ts": "createdAt", "updatedAt_ts": "updatedAt", "birthDate_ts": "birthDate", "dom": "email_domain",
    "id": "msgId", "mts": "createdAt", "profile.gender": "gender", "profile.isSmoking": "isSmoking",
    "profile.profession": "profession", "profile.income": "income",
}

COLUMN_NULL_PROFILE_SQL = f"""
WITH {_SUBS_SQL},
curd AS (SELECT *, CASE WHEN email LIKE '%@%' THEN CASE WHEN regexp_matches(split_part(email, '@', 2), '.com')
                   THEN regexp_extract(split_part(email, '@', 2), '^(.*?).com', 1) ELSE split_part(email, '@', 2) END END AS dom
         FROM cur),
mr AS (SELECT *, {feed_time_sql('createdAt')} AS mts FROM message_records)
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{_PROFILE_NAMES.get(c, c)}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {dict(cur='curd', subs='subs', message_records='mr')[src]}"
    for t, (src, cols) in _PROFILE_TABLES.items()
    for c in cols
)
