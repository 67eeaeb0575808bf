"""Fragments shared by the DuckDB reference queries that tests compare against."""

from __future__ import annotations


def feed_time_sql(c: str) -> str:
    """DuckDB expression reading a feed time text as a UTC timestamp, else null."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|\\+00:00)?') "
        f"OR regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN TRY_CAST(regexp_replace({c}, '(Z|\\+00:00)$', '') AS TIMESTAMP) END)"
    )


def current_users_sql() -> str:
    """CTEs ``u`` (parsed user rows) and ``cur`` (rows at their id's latest updatedAt)."""
    return f"""
u AS (
  SELECT id AS userId, {feed_time_sql('createdAt')} AS createdAt_ts, {feed_time_sql('updatedAt')} AS updatedAt_ts,
         {feed_time_sql('birthDate')} AS birthDate_ts, *
  FROM user_records
),
best AS (SELECT userId, max(updatedAt_ts) AS m FROM u WHERE updatedAt_ts IS NOT NULL GROUP BY userId),
cur AS (SELECT u.* FROM u JOIN best ON u.userId = best.userId AND u.updatedAt_ts = best.m)"""


def first_delivery_sql() -> str:
    """CTE ``msg1``: one row per message id from its earliest fetch, createdAt parsed as ``ts``."""
    return f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, createdAt NULLS FIRST, senderId NULLS FIRST, receiverId NULLS FIRST, message NULLS FIRST) AS rn
  FROM message_records
),
msg1 AS (SELECT id, {feed_time_sql('createdAt')} AS ts, createdAt, message, senderId, receiverId, fetched_at FROM ranked WHERE rn = 1)"""
