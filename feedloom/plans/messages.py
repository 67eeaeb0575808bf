"""Questions about the message feed.

The message table keeps every delivered row, repeats included, as the
curated ``msg`` table does. Questions about *messages* (rather than
deliveries) first reduce the feed to one row per message id, taken from its
earliest fetch (:func:`distinct_messages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.text import code_points, has_email_address, has_phone_number
from feedloom.functions.times import feed_time, utc_date
from feedloom.operators.latest import first_delivery
from feedloom.operators.quality import duplicate_keys
from feedloom.operators.sessions import sessionize
from feedloom.plans._sql import feed_time_sql, first_delivery_sql
from feedloom.sources.tables import message_records

MESSAGE_COLUMNS = ("msgId", "createdAt", "message", "senderId", "receiverId", "fetched_at")


def message_table(records: DataFrame) -> DataFrame:
    """The curated message table: one row per delivered record.

    ``id`` becomes ``msgId`` (text kept exactly) and ``createdAt`` a UTC
    timestamp, null when unreadable. Nothing is deduplicated.
    """
    return records.select(
        F.col("id").alias("msgId"),
        feed_time("createdAt").alias("createdAt"),
        "message",
        "senderId",
        "receiverId",
        "fetched_at",
    )


def distinct_messages(records: DataFrame, columns: tuple[str, ...] = ("createdAt", "message", "senderId", "receiverId")) -> DataFrame:
    """One row per message id from its earliest fetch, with ``createdAt`` parsed.

    Copies of one fetch are expected to be equal. When they differ, the
    copy least in (createdAt, senderId, receiverId, message) text order is
    taken, the same copy for every question. The three short columns always
    travel through the reduction; the body only when asked for, so narrow
    questions shuffle narrow rows.
    """
    carried = ["createdAt", "senderId", "receiverId"] + (["message"] if "message" in columns else [])
    return first_delivery(records, "id", "fetched_at", carried).withColumn("createdAt", feed_time("createdAt"))


# ---------------------------------------------------------------- deliveries


def daily_message_counts(messages: DataFrame) -> DataFrame:
    """Messages per UTC day of sending, busiest day first; unreadable times form a null day."""
    return (
        messages.groupBy(utc_date("createdAt").alias("createdAt_dt"))
        .agg(F.count(F.lit(1)).alias("msg_cnt"))
        .select("msg_cnt", "createdAt_dt")
        .orderBy(F.desc("msg_cnt"), F.asc_nulls_last("createdAt_dt"))
    )


def messages_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages were sent each day, repeated deliveries counted."""
    return daily_message_counts(message_table(message_records(spark, folder)))


MESSAGES_PER_DAY_SQL = f"""
SELECT count(*) AS msg_cnt, CAST({feed_time_sql('createdAt')} AS DATE) AS createdAt_dt
FROM message_records GROUP BY 2 ORDER BY 1 DESC, 2 ASC NULLS LAST
"""


def duplicate_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: each message id delivered more than once, with its row count."""
    msgs = message_records(spark, folder).select(F.col("id").alias("msgId"))
    return duplicate_keys(msgs, "msgId", "dup_msgId_cnt")


DUPLICATE_MESSAGE_IDS_SQL = """
SELECT id AS msgId, count(*) AS dup_msgId_cnt FROM message_records GROUP BY id HAVING count(*) > 1
"""


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch day: deliveries, those over a day late, those dated in the future, unreadable times."""
    m = message_records(spark, folder).select("fetched_at", feed_time("createdAt").alias("ts"))
    lag = F.unix_micros("fetched_at") - F.unix_micros("ts")
    return m.groupBy(utc_date("fetched_at").alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(lag > F.lit(86_400_000_000)).alias("late"),
        F.count_if(F.col("ts") > F.col("fetched_at")).alias("future"),
        F.count_if(F.col("ts").isNull()).alias("unreadable"),
    )


LATE_ARRIVALS_BY_DAY_SQL = f"""
WITH m AS (SELECT CAST(timezone('UTC', fetched_at) AS TIMESTAMP) AS f, {feed_time_sql('createdAt')} AS ts FROM message_records)
SELECT CAST(f AS DATE) AS fetch_day, count(*) AS delivered,
       count(*) FILTER (WHERE f > ts + INTERVAL 1 DAY) AS late,
       count(*) FILTER (WHERE ts > f) AS future,
       count(*) FILTER (WHERE ts IS NULL) AS unreadable
FROM m GROUP BY 1
"""


# ------------------------------------------------------------------ senders


def sender_summary(messages: DataFrame) -> DataFrame:
    """Per sender: messages, distinct receivers, first and last send time."""
    return (
        messages.where(F.col("senderId").isNotNull())
        .groupBy("senderId")
        .agg(
            F.count(F.lit(1)).alias("sent"),
            F.count_distinct("receiverId").alias("receivers"),
            F.min("createdAt").alias("first_sent"),
            F.max("createdAt").alias("last_sent"),
        )
    )


def messages_sent_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender: distinct messages, distinct receivers, first and last send times."""
    return sender_summary(distinct_messages(message_records(spark, folder), ("createdAt", "senderId", "receiverId")))


MESSAGES_SENT_PER_USER_SQL = f"""
WITH {first_delivery_sql()}
SELECT senderId, count(*) AS sent, count(DISTINCT receiverId) AS receivers, min(ts) AS first_sent, max(ts) AS last_sent
FROM msg1 WHERE senderId IS NOT NULL GROUP BY senderId
"""


def messages_received_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per receiver: distinct messages received and distinct senders heard from."""
    m = distinct_messages(message_records(spark, folder), ("senderId", "receiverId"))
    return (
        m.where(F.col("receiverId").isNotNull())
        .groupBy("receiverId")
        .agg(F.count(F.lit(1)).alias("received"), F.count_distinct("senderId").alias("senders"))
    )


MESSAGES_RECEIVED_PER_USER_SQL = f"""
WITH {first_delivery_sql()}
SELECT receiverId, count(*) AS received, count(DISTINCT senderId) AS senders
FROM msg1 WHERE receiverId IS NOT NULL GROUP BY receiverId
"""


def top_senders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` senders with the most distinct message ids, ranked; ties by id."""
    counts = (
        message_records(spark, folder)
        .where(F.col("senderId").isNotNull())
        .select("senderId", "id")
        .distinct()
        .groupBy("senderId")
        .agg(F.count(F.lit(1)).alias("sent"))
    )
    # orderBy + limit plans as a per-task top-k merged once (TakeOrderedAndProject).
    top = counts.orderBy(F.desc("sent"), F.asc("senderId")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("sent"), F.asc("senderId"))))
    return ranked.select(F.col("rank").cast("int"), "senderId", "sent")


TOP_SENDERS_SQL = """
WITH c AS (SELECT senderId, count(DISTINCT id) AS sent FROM message_records WHERE senderId IS NOT NULL GROUP BY senderId)
SELECT CAST(row_number() OVER (ORDER BY sent DESC, senderId) AS INTEGER) AS rank, senderId, sent
FROM c ORDER BY sent DESC, senderId LIMIT 10
"""


def daily_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of sending: distinct active senders and distinct messages."""
    m = distinct_messages(message_records(spark, folder), ("createdAt", "senderId"))
    return (
        m.where(F.col("createdAt").isNotNull())
        .groupBy(utc_date("createdAt").alias("day"))
        .agg(F.count_distinct("senderId").alias("senders"), F.count(F.lit(1)).alias("messages"))
    )


DAILY_ACTIVE_SENDERS_SQL = f"""
WITH {first_delivery_sql()}
SELECT CAST(ts AS DATE) AS day, count(DISTINCT senderId) AS senders, count(*) AS messages
FROM msg1 WHERE ts IS NOT NULL GROUP BY 1
"""


def message_length_stats_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of sending: messages and total, longest and mean length in code points."""
    m = distinct_messages(message_records(spark, folder), ("createdAt", "message"))
    return (
        m.where(F.col("createdAt").isNotNull() & F.col("message").isNotNull())
        .groupBy(utc_date("createdAt").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(code_points("message")).cast("long").alias("total_chars"),
            F.max(code_points("message")).cast("long").alias("max_chars"),
        )
        .withColumn("avg_chars", F.col("total_chars") / F.col("messages"))
    )


MESSAGE_LENGTH_STATS_BY_DAY_SQL = f"""
WITH {first_delivery_sql()}
SELECT CAST(ts AS DATE) AS day, count(*) AS messages, CAST(sum(length(message)) AS BIGINT) AS total_chars,
       CAST(max(length(message)) AS BIGINT) AS max_chars, sum(length(message)) / count(*) AS avg_chars
FROM msg1 WHERE ts IS NOT NULL AND message IS NOT NULL GROUP BY 1
"""


def sender_day_counts(messages: DataFrame) -> DataFrame:
    """Messages per (senderId, UTC day), for senders and readable times only."""
    return (
        messages.where(F.col("senderId").isNotNull() & F.col("createdAt").isNotNull())
        .groupBy("senderId", utc_date("createdAt").alias("day"))
        .agg(F.count(F.lit(1)).alias("day_messages"))
    )


def sender_rolling_7day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender and active day: messages that day and over the seven days ending it.

    The window runs over per-day counts, so a heavy sender contributes one
    row per active day, not one per message.
    """
    daily = sender_day_counts(distinct_messages(message_records(spark, folder), ("createdAt", "senderId")))
    w = Window.partitionBy("senderId").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("messages_7d", F.sum("day_messages").over(w)).select(
        "senderId", "day", "day_messages", "messages_7d"
    )


SENDER_ROLLING_7DAY_SQL = f"""
WITH {first_delivery_sql()},
d AS (SELECT senderId, CAST(ts AS DATE) AS day, count(*) AS day_messages FROM msg1
      WHERE senderId IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT a.senderId, a.day, a.day_messages, CAST(sum(b.day_messages) AS BIGINT) AS messages_7d
FROM d a JOIN d b ON a.senderId = b.senderId AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY 1, 2, 3
"""


def sender_daily_anomalies(spark: SparkSession, folder: str, min_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Sender-days whose count exceeds the sender's daily mean by more than ``sigmas`` population SDs."""
    daily = sender_day_counts(distinct_messages(message_records(spark, folder), ("createdAt", "senderId")))
    stats = (
        daily.groupBy("senderId")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("day_messages").alias("mean"),
            F.stddev_pop("day_messages").alias("sd"),
        )
        .where(F.col("days") >= min_days)
    )
    return (
        daily.join(stats, "senderId")
        .where(F.col("day_messages") > F.col("mean") + F.lit(sigmas) * F.col("sd"))
        .select("senderId", "day", F.col("day_messages").alias("messages"), "mean", "sd")
    )


SENDER_DAILY_ANOMALIES_SQL = f"""
WITH {first_delivery_sql()},
d AS (SELECT senderId, CAST(ts AS DATE) AS day, count(*) AS messages FROM msg1
      WHERE senderId IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT senderId, count(*) AS days, avg(messages) AS mean, stddev_pop(messages) AS sd FROM d GROUP BY 1 HAVING count(*) >= 7)
SELECT d.senderId, d.day, d.messages, s.mean, s.sd FROM d JOIN s USING (senderId) WHERE d.messages > s.mean + 3 * s.sd
"""


def sender_monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Senders of each first-sending-month cohort still sending k months later."""
    m = message_records(spark, folder).select("senderId", feed_time("createdAt").alias("ts"))
    active = (
        m.where(F.col("senderId").isNotNull() & F.col("ts").isNotNull())
        .select("senderId", F.trunc(utc_date("ts"), "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("senderId").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "senderId")
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("senders"))
        .join(sizes, "cohort")
        .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_offset", "senders", "cohort_size")
    )


SENDER_MONTHLY_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT senderId, date_trunc('month', CAST({feed_time_sql('createdAt')} AS DATE)) AS month
           FROM message_records WHERE senderId IS NOT NULL AND {feed_time_sql('createdAt')} IS NOT NULL),
c AS (SELECT senderId, min(month) AS cohort FROM a GROUP BY 1),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS month_offset,
       count(*) AS senders, z.cohort_size
FROM a JOIN c USING (senderId) JOIN z USING (cohort) GROUP BY c.cohort, a.month, z.cohort_size
"""


def sender_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each sender's messages split into sessions at gaps of more than ``gap_minutes``.

    Sessionization orders messages per (sender, hour), so the broadcast
    account's messages spread over many tasks (see :func:`sessionize`).
    """
    m = distinct_messages(message_records(spark, folder), ("createdAt", "senderId"))
    sessions = sessionize(m, "senderId", "createdAt", gap_minutes * 60)
    return sessions.withColumnRenamed("events", "messages")


SENDER_SESSIONS_SQL = f"""
WITH {first_delivery_sql()},
o AS (SELECT senderId, ts, CASE WHEN lag(ts) OVER (PARTITION BY senderId ORDER BY ts) IS NULL
        OR ts - lag(ts) OVER (PARTITION BY senderId ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM msg1 WHERE senderId IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT senderId, ts, sum(brk) OVER (PARTITION BY senderId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT senderId, min(ts) AS session_start, max(ts) AS session_end, count(*) AS messages FROM g GROUP BY senderId, sid
"""


# ----------------------------------------------------------------- contacts


def conversation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per unordered pair of users: messages exchanged, first and last message time."""
    m = distinct_messages(message_records(spark, folder), ("createdAt", "senderId", "receiverId"))
    m = m.where(F.col("senderId").isNotNull() & F.col("receiverId").isNotNull())
    return m.groupBy(
        F.least("senderId", "receiverId").alias("user_a"), F.greatest("senderId", "receiverId").alias("user_b")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("createdAt").alias("first_at"),
        F.max("createdAt").alias("last_at"),
    )


CONVERSATION_PAIRS_SQL = f"""
WITH {first_delivery_sql()}
SELECT least(senderId, receiverId) AS user_a, greatest(senderId, receiverId) AS user_b,
       count(*) AS messages, min(ts) AS first_at, max(ts) AS last_at
FROM msg1 WHERE senderId IS NOT NULL AND receiverId IS NOT NULL GROUP BY 1, 2
"""


def reciprocal_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct users who each sent the other a message, with counts per direction.

    One aggregate over the unordered pair counts both directions, so no
    self-join of the directed pairs is needed.
    """
    m = distinct_messages(message_records(spark, folder), ("senderId", "receiverId"))
    m = m.where(F.col("senderId").isNotNull() & F.col("receiverId").isNotNull() & (F.col("senderId") != F.col("receiverId")))
    return (
        m.groupBy(F.least("senderId", "receiverId").alias("user_a"), F.greatest("senderId", "receiverId").alias("user_b"))
        .agg(
            F.count_if(F.col("senderId") < F.col("receiverId")).alias("a_to_b"),
            F.count_if(F.col("senderId") > F.col("receiverId")).alias("b_to_a"),
        )
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )


RECIPROCAL_CONTACTS_SQL = f"""
WITH {first_delivery_sql()}
SELECT least(senderId, receiverId) AS user_a, greatest(senderId, receiverId) AS user_b,
       count(*) FILTER (WHERE senderId < receiverId) AS a_to_b, count(*) FILTER (WHERE senderId > receiverId) AS b_to_a
FROM msg1 WHERE senderId IS NOT NULL AND receiverId IS NOT NULL AND senderId <> receiverId
GROUP BY 1, 2 HAVING a_to_b > 0 AND b_to_a > 0
"""


def reply_latency(spark: SparkSession, folder: str, bucket_seconds: int = 3600) -> DataFrame:
    """For each message that got a reply: the first reply back and the seconds it took.

    The reply to a message from s to r at time t is the earliest message
    from r to s strictly after t (smallest id among equal times). The search
    runs in windows per (conversation pair, time bucket), newest first, with
    a running minimum over strictly later rows (a growing frame, linear per
    window). A message whose reply falls in a later bucket takes the
    earliest opposite-direction message of the pair's later buckets, found
    on a table with one row per active (pair, bucket). A very busy pair thus
    spreads over one task per bucket.
    """
    m = distinct_messages(message_records(spark, folder), ("createdAt", "senderId", "receiverId"))
    m = m.where(
        F.col("senderId").isNotNull()
        & F.col("receiverId").isNotNull()
        & (F.col("senderId") != F.col("receiverId"))
        & F.col("createdAt").isNotNull()
    ).select(
        F.col("id").alias("msgId"),
        "senderId",
        "receiverId",
        F.unix_micros("createdAt").alias("us"),
        F.least("senderId", "receiverId").alias("ua"),
        F.greatest("senderId", "receiverId").alias("ub"),
        (F.col("senderId") < F.col("receiverId")).alias("forward"),
    ).withColumn("bk", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000)))
    candidate = F.struct("us", "msgId")
    fwd, back = F.when(F.col("forward"), candidate), F.when(~F.col("forward"), candidate)
    later = Window.partitionBy("ua", "ub", "bk").orderBy(F.desc("us")).rangeBetween(Window.unboundedPreceding, -1)
    local = m.withColumns({"later_fwd": F.min(fwd).over(later), "later_back": F.min(back).over(later)})
    buckets = m.groupBy("ua", "ub", "bk").agg(F.min(fwd).alias("first_fwd"), F.min(back).alias("first_back"))
    after = Window.partitionBy("ua", "ub").orderBy(F.desc("bk")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        "ua", "ub", "bk", F.min("first_fwd").over(after).alias("next_fwd"), F.min("first_back").over(after).alias("next_back")
    )
    joined = local.join(buckets, ["ua", "ub", "bk"])
    reply = F.when(F.col("forward"), F.coalesce("later_back", "next_back")).otherwise(F.coalesce("later_fwd", "next_fwd"))
    return (
        joined.withColumn("reply", reply)
        .where(F.col("reply").isNotNull())
        .select(
            "msgId",
            "senderId",
            "receiverId",
            F.col("reply.msgId").alias("reply_msgId"),
            ((F.col("reply.us") - F.col("us")) / F.lit(1e6)).alias("reply_seconds"),
        )
    )


REPLY_LATENCY_SQL = f"""
WITH {first_delivery_sql()},
m AS (SELECT id, senderId, receiverId, ts FROM msg1
      WHERE senderId IS NOT NULL AND receiverId IS NOT NULL AND senderId <> receiverId AND ts IS NOT NULL),
c AS (SELECT a.id AS msgId, a.senderId, a.receiverId, b.id AS reply_msgId, a.ts AS t0, b.ts AS t1,
             row_number() OVER (PARTITION BY a.id ORDER BY b.ts, b.id) AS rn
      FROM m a JOIN m b ON b.senderId = a.receiverId AND b.receiverId = a.senderId AND b.ts > a.ts)
SELECT msgId, senderId, receiverId, reply_msgId, epoch_us(t1 - t0) / 1e6 AS reply_seconds FROM c WHERE rn = 1
"""


def message_pii_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose body holds an e-mail address or a phone number."""
    m = distinct_messages(message_records(spark, folder), ("message",)).where(F.col("message").isNotNull())
    flagged = m.select(
        F.col("id").alias("msgId"),
        has_email_address("message").alias("has_email"),
        has_phone_number("message").alias("has_phone"),
    )
    return flagged.where(F.col("has_email") | F.col("has_phone"))


MESSAGE_PII_SCAN_SQL = f"""
WITH {first_delivery_sql()},
f AS (SELECT id AS msgId,
             regexp_matches(message, '[a-z0-9._%+-]+@([a-z0-9-]+\\.)+[a-z]{{2,}}', 'i') AS has_email,
             regexp_matches(message, '\\+[0-9]([- ]?[0-9]){{6,14}}') AS has_phone
      FROM msg1 WHERE message IS NOT NULL)
SELECT * FROM f WHERE has_email OR has_phone
"""


# ---------------------------------------------------------------- time texts


def timestamp_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and time column: non-null texts and those that do not read as a time."""
    from feedloom.sources.tables import user_records

    def audit(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        counts = df.agg(
            *[F.count(c).alias(f"nn_{c}") for c in cols],
            *[F.count_if(F.col(c).isNotNull() & feed_time(c).isNull()).alias(f"bad_{c}") for c in cols],
        )
        pairs = ", ".join(f"'{c}', nn_{c}, bad_{c}" for c in cols)
        return counts.select(
            F.lit(table).alias("table_name"),
            F.expr(f"stack({len(cols)}, {pairs}) as (column_name, non_null, unreadable)"),
        )

    users = audit(user_records(spark, folder), "user_records", ["createdAt", "updatedAt", "birthDate"])
    msgs = audit(message_records(spark, folder), "message_records", ["createdAt"])
    return users.unionByName(msgs)


TIMESTAMP_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {feed_time_sql(c)} IS NULL) AS unreadable FROM {t}"
    for t, c in [
        ("user_records", "createdAt"),
        ("user_records", "updatedAt"),
        ("user_records", "birthDate"),
        ("message_records", "createdAt"),
    ]
)


def message_redelivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC fetch day: messages delivered again after an earlier fetch day, and how late.

    ``redelivered`` counts rows of ids first delivered on an earlier day,
    ``messages`` their distinct ids, and ``mean_days`` / ``max_days`` the
    days since each id's first delivery. The largest ``max_days`` bounds
    the horizon a streaming deduplication must remember ids for. Rows are
    first reduced to one per (id, fetch day), so a hot id is one row per day.
    """
    per_day = (
        message_records(spark, folder)
        .groupBy("id", utc_date("fetched_at").alias("fetch_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = per_day.groupBy("id").agg(F.min("fetch_day").alias("first_day"))
    later = per_day.join(first, "id").where(F.col("fetch_day") > F.col("first_day"))
    lag_days = F.datediff("fetch_day", "first_day")
    return later.groupBy("fetch_day").agg(
        F.sum("n").cast("long").alias("redelivered"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum(lag_days * F.col("n")) / F.sum("n")).alias("mean_days"),
        F.max(lag_days).alias("max_days"),
    )


MESSAGE_REDELIVERY_LAG_SQL = """
WITH d AS (SELECT id, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, count(*) AS n FROM message_records GROUP BY 1, 2),
f AS (SELECT id, min(fetch_day) AS first_day FROM d GROUP BY 1),
l AS (SELECT d.fetch_day, d.n, date_diff('day', f.first_day, d.fetch_day) AS lag FROM d JOIN f USING (id) WHERE d.fetch_day > f.first_day)
SELECT fetch_day, CAST(sum(n) AS BIGINT) AS redelivered, count(*) AS messages, sum(lag * n) / sum(n) AS mean_days,
       CAST(max(lag) AS INTEGER) AS max_days
FROM l GROUP BY 1
"""
