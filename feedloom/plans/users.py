"""Questions about the user feed: current users, their attributes and subscriptions.

A user id has many records, one per version and fetch. The *current* rows
of an id are those carrying its greatest readable ``updatedAt``; ties and
exact repeats all stay, and an id whose every ``updatedAt`` is unreadable
vanishes (:func:`current_users`). Child tables are split off the current
rows, so deduplication happens before, not after, the split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.email import email_domain, email_host, email_is_well_formed
from feedloom.functions.times import feed_time, utc_date, utc_month
from feedloom.operators.latest import latest_per_key
from feedloom.operators.nested import explode_child, flatten_struct
from feedloom.operators.quality import duplicate_keys, null_counts
from feedloom.operators.stamps import RUN_DATE, STAMP_COLUMNS
from feedloom.plans._sql import current_users_sql, feed_time_sql, first_delivery_sql
from feedloom.session import fresh_dir
from feedloom.sinks.writers import publish
from feedloom.sources.tables import message_records, user_records

TIME_COLUMNS = ("createdAt", "updatedAt", "birthDate")


def user_table(records: DataFrame) -> DataFrame:
    """User records with ``id`` renamed ``userId`` and the three times parsed as UTC."""
    return records.select(
        *[
            feed_time(c).alias(c) if c in TIME_COLUMNS else (F.col("id").alias("userId") if c == "id" else F.col(c))
            for c in records.columns
        ]
    )


def current_users(records: DataFrame) -> DataFrame:
    """The current user rows: each id's rows at its greatest readable ``updatedAt``."""
    return latest_per_key(user_table(records), "userId", "updatedAt")


def attribute_table(current: DataFrame) -> DataFrame:
    """``userId`` and the profile fields, one row per current row."""
    return flatten_struct(current, "userId", "profile")


def subscription_table(current: DataFrame) -> DataFrame:
    """One row per subscription element, or one all-null row for a user without any."""
    return explode_child(current, "userId", "subscription")


def current_subscription_rows(subscriptions: DataFrame) -> DataFrame:
    """Each user's rows at its greatest ``startDate``, compared as text; ties kept."""
    return latest_per_key(subscriptions, "userId", "startDate")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_users(user_records(spark, folder))


# ------------------------------------------------------------ curated tables


def latest_user_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every row at its user id's latest update time, nested columns intact."""
    return _current(spark, folder)


LATEST_USER_VERSIONS_SQL = f"""
WITH {current_users_sql()}
SELECT userId, createdAt_ts AS createdAt, updatedAt_ts AS updatedAt, birthDate_ts AS birthDate, firstName, lastName,
       email, address, zipCode, city, country, profile, subscription, fetched_at
FROM cur
"""


def _stored(table: DataFrame, name: str, run_date: str) -> DataFrame:
    """Store a child table as recent snapshot plus dated archive; the stored rows without their stamps."""
    root = f"{fresh_dir(table.sparkSession, 'curated')}/{name}"
    return publish(table, f"{root}/recent", f"{root}/archive", run_date).drop(*STAMP_COLUMNS)


def user_attributes(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The one-to-one attribute table split off the current user rows, stored and returned."""
    return _stored(attribute_table(_current(spark, folder)), "user_attributes", run_date)


USER_ATTRIBUTES_SQL = f"""
WITH {current_users_sql()}
SELECT userId, profile.gender AS gender, profile.isSmoking AS isSmoking, profile.profession AS profession,
       profile.income AS income FROM cur
"""

_SUBS_SQL = f"""{current_users_sql()},
subs AS (
  SELECT userId, s.startDate, s.endDate, s.status, s.amount
  FROM (SELECT userId, unnest(CASE WHEN subscription IS NULL OR len(subscription) = 0
                                   THEN [NULL::STRUCT(startDate VARCHAR, endDate VARCHAR, status VARCHAR, amount DOUBLE)]
                                   ELSE subscription END) AS s FROM cur)
),
cursub AS (
  SELECT subs.* FROM subs JOIN (SELECT userId, max(startDate) AS m FROM subs WHERE startDate IS NOT NULL GROUP BY 1) b
  ON subs.userId = b.userId AND subs.startDate = b.m
)"""


def user_subscriptions(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The subscription history of the current user rows, one placeholder row for none; stored and returned."""
    return _stored(subscription_table(_current(spark, folder)), "user_subscription", run_date)


USER_SUBSCRIPTIONS_SQL = f"WITH {_SUBS_SQL}\nSELECT * FROM subs"


def current_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Each current user's latest subscription rows by start date (as text), ties kept."""
    return current_subscription_rows(subscription_table(_current(spark, folder)))


CURRENT_SUBSCRIPTIONS_SQL = f"WITH {_SUBS_SQL}\nSELECT * FROM cursub"


def email_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The historical ``email_domain`` feature of each current user row."""
    cur = _current(spark, folder)
    return cur.select("userId", "email", email_domain("email").alias("email_domain"))


# DuckDB's regexp_extract with a lazy prefix stops before the first character followed by 'com'.
_DOMAIN_SQL = (
    "CASE WHEN email LIKE '%@%' THEN "
    "CASE WHEN regexp_matches(split_part(email, '@', 2), '.com') "
    "THEN regexp_extract(split_part(email, '@', 2), '^(.*?).com', 1) ELSE split_part(email, '@', 2) END END"
)

EMAIL_DOMAINS_SQL = f"""
WITH {current_users_sql()}
SELECT userId, email, {_DOMAIN_SQL} AS email_domain FROM cur
"""


def email_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The real, lower-cased e-mail host of each current user row."""
    cur = _current(spark, folder)
    return cur.select("userId", "email", email_host("email").alias("email_host"))


EMAIL_HOSTS_SQL = f"""
WITH {current_users_sql()}
SELECT userId, email,
       CASE WHEN email LIKE '%@%' AND trim(lower(split_part(email, '@', -1)), ' ') <> ''
            THEN trim(lower(split_part(email, '@', -1)), ' ') END AS email_host
FROM cur
"""


# ------------------------------------------------------- report questions


def lonely_users(current: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct current user ids that equal no receiver id (``EXCEPT DISTINCT``, an anti join)."""
    ids = current.select(F.col("userId").alias("lonely_usrId"))
    # Distinct receivers first (combined map-side), so a busy receiver is one row.
    receivers = (
        messages.select(F.col("receiverId").alias("lonely_usrId")).where(F.col("lonely_usrId").isNotNull()).distinct()
    )
    return ids.subtract(receivers)


def users_never_messaged(spark: SparkSession, folder: str) -> DataFrame:
    """Current users who never received a message; sending does not matter."""
    return lonely_users(_current(spark, folder), message_records(spark, folder))


USERS_NEVER_MESSAGED_SQL = f"""
WITH {current_users_sql()}
SELECT DISTINCT userId AS lonely_usrId FROM cur
EXCEPT SELECT receiverId FROM message_records WHERE receiverId IS NOT NULL
"""


def active_subscription_rows(subscriptions: DataFrame) -> DataFrame:
    """One row: subscription rows whose status is exactly ``Active``, as text."""
    return subscriptions.agg(F.count_if(F.col("status") == F.lit("Active")).cast("string").alias("actv_sub_cnt"))


def active_subscription_count(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rows of current users with status exactly ``Active``, over all history."""
    return active_subscription_rows(subscription_table(_current(spark, folder)))


ACTIVE_SUBSCRIPTION_COUNT_SQL = f"""
WITH {_SUBS_SQL}
SELECT CAST(count(*) FILTER (WHERE status = 'Active') AS VARCHAR) AS actv_sub_cnt FROM subs
"""


def freemium_users(current_subs: DataFrame, messages: DataFrame) -> DataFrame:
    """Users with a current subscription of known, non-Active status who sent a message."""
    lapsed = current_subs.where(F.col("status") != F.lit("Active")).select(F.col("userId").alias("freemiuim_userId"))
    # Distinct senders first (combined map-side), so the broadcast account is one row.
    senders = messages.select(F.col("senderId").alias("freemiuim_userId")).distinct()
    return lapsed.intersect(senders)


def inactive_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose latest subscription is known and not Active, and who sent a message."""
    subs = current_subscription_rows(subscription_table(_current(spark, folder)))
    return freemium_users(subs, message_records(spark, folder))


INACTIVE_SENDERS_SQL = f"""
WITH {_SUBS_SQL}
SELECT DISTINCT userId AS freemiuim_userId FROM cursub WHERE status <> 'Active'
INTERSECT SELECT senderId FROM message_records
"""


# ---------------------------------------------------------------- DQ checks

# Report column -> checked column, for the ten quality checks, per table.
USER_NULL_CHECKS = {"null_zip_cnt": "zipCode", "null_city_cnt": "city", "null_addr_cnt": "address", "null_cntry_cnt": "country"}
ATTRIBUTE_NULL_CHECKS = {"null_gendr_cnt": "gender", "null_income_cnt": "income"}
SUBSCRIPTION_NULL_CHECKS = {"null_subs_amt_cnt": "amount", "null_subs_status_cnt": "status"}


def _user_null(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return null_counts(_current(spark, folder), {name: USER_NULL_CHECKS[name]})


def _attr_null(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return null_counts(attribute_table(_current(spark, folder)), {name: ATTRIBUTE_NULL_CHECKS[name]})


def _sub_null(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return null_counts(subscription_table(_current(spark, folder)), {name: SUBSCRIPTION_NULL_CHECKS[name]})


def null_zip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: current user rows without a zip code."""
    return _user_null(spark, folder, "null_zip_cnt")


def null_city_count(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: current user rows without a city."""
    return _user_null(spark, folder, "null_city_cnt")


def null_address_count(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: current user rows without an address."""
    return _user_null(spark, folder, "null_addr_cnt")


def null_country_count(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: current user rows without a country."""
    return _user_null(spark, folder, "null_cntry_cnt")


def null_gender_count(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: current attribute rows without a gender, null profiles included."""
    return _attr_null(spark, folder, "null_gendr_cnt")


def null_income_count(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: current attribute rows without an income, null profiles included."""
    return _attr_null(spark, folder, "null_income_cnt")


def null_subscription_amount_count(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: subscription rows without an amount, placeholders included."""
    return _sub_null(spark, folder, "null_subs_amt_cnt")


def null_subscription_status_count(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: subscription rows without a status, placeholders included."""
    return _sub_null(spark, folder, "null_subs_status_cnt")


def _null_sql(alias: str, expr: str, source: str) -> str:
    if source == "subs":
        return f"WITH {_SUBS_SQL}\nSELECT count(*) FILTER (WHERE {expr} IS NULL) AS {alias} FROM subs"
    return f"WITH {current_users_sql()}\nSELECT count(*) FILTER (WHERE {expr} IS NULL) AS {alias} FROM cur"


NULL_ZIP_COUNT_SQL = _null_sql("null_zip_cnt", "zipCode", "cur")
NULL_CITY_COUNT_SQL = _null_sql("null_city_cnt", "city", "cur")
NULL_ADDRESS_COUNT_SQL = _null_sql("null_addr_cnt", "address", "cur")
NULL_COUNTRY_COUNT_SQL = _null_sql("null_cntry_cnt", "country", "cur")
NULL_GENDER_COUNT_SQL = _null_sql("null_gendr_cnt", "profile.gender", "cur")
NULL_INCOME_COUNT_SQL = _null_sql("null_income_cnt", "profile.income", "cur")
NULL_SUBSCRIPTION_AMOUNT_COUNT_SQL = _null_sql("null_subs_amt_cnt", "amount", "subs")
NULL_SUBSCRIPTION_STATUS_COUNT_SQL = _null_sql("null_subs_status_cnt", "status", "subs")


def tied_user_ids(current: DataFrame) -> DataFrame:
    """User ids with two or more current rows, i.e. ties at the latest version."""
    return duplicate_keys(current.select("userId"), "userId", "dup_usrId_cnt")


def duplicate_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: user ids still holding several rows after keeping the latest version."""
    return tied_user_ids(_current(spark, folder))


DUPLICATE_USER_IDS_SQL = f"""
WITH {current_users_sql()}
SELECT userId, count(*) AS dup_usrId_cnt FROM cur GROUP BY userId HAVING count(*) > 1
"""


def invalid_email_users(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check: current users whose e-mail is present but malformed."""
    cur = _current(spark, folder)
    return cur.where(F.col("email").isNotNull() & ~email_is_well_formed("email")).select("userId", "email").distinct()


INVALID_EMAIL_USERS_SQL = f"""
WITH {current_users_sql()}
SELECT DISTINCT userId, email FROM cur
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s.]+(\\.[^@\\s.]+)+')
"""


def orphan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message rows whose sender or receiver is no user known to the user feed.

    Known ids are every id of the user feed, any version. Each role is an
    anti join against the distinct known ids, aggregated to rows and ids.
    """
    known = user_records(spark, folder).select(F.col("id").alias("uid")).distinct()
    msgs = message_records(spark, folder)

    def role(name: str, col: str) -> DataFrame:
        # Rows per id first (combined map-side): a hot id reaches the anti join as one row.
        per_id = msgs.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("uid")).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_id.join(known, "uid", "left_anti")
        return orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_ids")
        ).select(F.lit(name).alias("role"), "rows", "distinct_ids")

    return role("sender", "senderId").unionByName(role("receiver", "receiverId"))


ORPHAN_MESSAGES_SQL = """
SELECT 'sender' AS role, count(*) AS rows, count(DISTINCT senderId) AS distinct_ids FROM message_records
WHERE senderId IS NOT NULL AND senderId NOT IN (SELECT id FROM user_records)
UNION ALL
SELECT 'receiver', count(*), count(DISTINCT receiverId) FROM message_records
WHERE receiverId IS NOT NULL AND receiverId NOT IN (SELECT id FROM user_records)
"""


# ----------------------------------------------------------- user analytics


def users_by_email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Current users per ``email_domain`` value, null forming its own group."""
    return (
        email_domains(spark, folder)
        .groupBy("email_domain")
        .agg(F.count_distinct("userId").alias("users"))
    )


USERS_BY_EMAIL_DOMAIN_SQL = f"""
WITH {current_users_sql()}
SELECT {_DOMAIN_SQL} AS email_domain, count(DISTINCT userId) AS users FROM cur GROUP BY 1
"""


def users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Current users per country, null forming its own group."""
    return _current(spark, folder).groupBy("country").agg(F.count_distinct("userId").alias("users"))


USERS_BY_COUNTRY_SQL = f"""
WITH {current_users_sql()}
SELECT country, count(DISTINCT userId) AS users FROM cur GROUP BY 1
"""


def income_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Income summary of current attribute rows per gender value."""
    return (
        attribute_table(_current(spark, folder))
        .groupBy("gender")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("userId").alias("users"),
            F.avg("income").alias("avg_income"),
            F.count_if(F.col("income").isNull()).alias("null_income"),
        )
    )


INCOME_BY_GENDER_SQL = f"""
WITH {current_users_sql()}
SELECT profile.gender AS gender, count(*) AS rows, count(DISTINCT userId) AS users, avg(profile.income) AS avg_income,
       count(*) FILTER (WHERE profile.income IS NULL) AS null_income
FROM cur GROUP BY 1
"""


def age_bands(spark: SparkSession, folder: str, run_date: str | dt.date = "2024-04-01") -> DataFrame:
    """Current users per ten-year age band at ``run_date``; unknown birth dates form a null band."""
    on = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    born = utc_date("birthDate")
    before_birthday = (F.month(born) > F.lit(on.month)) | (
        (F.month(born) == F.lit(on.month)) & (F.dayofmonth(born) > F.lit(on.day))
    )
    age = F.lit(on.year) - F.year(born) - before_birthday.cast("int")
    band = (F.floor(age / F.lit(10)) * F.lit(10)).cast("int")
    return _current(spark, folder).groupBy(band.alias("band")).agg(F.count_distinct("userId").alias("users"))


AGE_BANDS_SQL = f"""
WITH {current_users_sql()},
b AS (SELECT userId, CAST(birthDate_ts AS DATE) AS d FROM cur)
SELECT CAST(floor((2024 - year(d) - CASE WHEN month(d) > 4 OR (month(d) = 4 AND day(d) > 1) THEN 1 ELSE 0 END) / 10) * 10 AS INTEGER) AS band,
       count(DISTINCT userId) AS users
FROM b GROUP BY 1
"""


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Current users per UTC month of sign-up, null forming its own group."""
    return _current(spark, folder).groupBy(utc_month("createdAt").alias("month")).agg(
        F.count_distinct("userId").alias("users")
    )


SIGNUP_COHORTS_SQL = f"""
WITH {current_users_sql()}
SELECT strftime(createdAt_ts, '%Y-%m') AS month, count(DISTINCT userId) AS users FROM cur GROUP BY 1
"""


def subscription_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Current subscriptions per status: users, rows and total amount."""
    subs = current_subscription_rows(subscription_table(_current(spark, folder)))
    return subs.groupBy("status").agg(
        F.count_distinct("userId").alias("users"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("total_amount"),
    )


SUBSCRIPTION_STATUS_SUMMARY_SQL = f"""
WITH {_SUBS_SQL}
SELECT status, count(DISTINCT userId) AS users, count(*) AS rows, sum(amount) AS total_amount FROM cursub GROUP BY 1
"""


def lapsed_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Users who once had an Active subscription but whose latest one is not Active."""
    subs = subscription_table(_current(spark, folder))
    ever_active = subs.where(F.col("status") == F.lit("Active")).select("userId").distinct()
    latest = current_subscription_rows(subs).groupBy("userId").agg(
        F.count_if(F.col("status") == F.lit("Active")).alias("active_now")
    )
    return latest.where(F.col("active_now") == 0).select("userId").join(ever_active, "userId", "left_semi")


LAPSED_SUBSCRIBERS_SQL = f"""
WITH {_SUBS_SQL}
SELECT userId FROM cursub GROUP BY userId HAVING count(*) FILTER (WHERE status = 'Active') = 0
INTERSECT SELECT userId FROM subs WHERE status = 'Active'
"""


def subscription_starts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions of current users by start month (read as a date) and status."""
    current = _current(spark, folder)
    # Only real elements: exploding the non-empty arrays skips the placeholder rows.
    real = current.where(F.size("subscription") > 0).select("userId", F.inline("subscription"))
    return real.groupBy(utc_month(feed_time("startDate")).alias("month"), "status").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.sum("amount").alias("total_amount")
    )


SUBSCRIPTION_STARTS_BY_MONTH_SQL = f"""
WITH {current_users_sql()},
s AS (SELECT userId, unnest(subscription) AS e FROM cur WHERE subscription IS NOT NULL)
SELECT strftime({feed_time_sql('e.startDate')}, '%Y-%m') AS month, e.status AS status, count(*) AS subscriptions,
       sum(e.amount) AS total_amount
FROM s GROUP BY 1, 2
"""


def messaging_by_subscription_status(spark: SparkSession, folder: str) -> DataFrame:
    """Senders and their messages per current subscription status; no subscription apart."""
    statuses = (
        current_subscription_rows(subscription_table(_current(spark, folder)))
        .select(F.col("userId").alias("senderId"), "status")
        .distinct()
        .withColumn("subscribed", F.lit(True))
    )
    per_sender = distinct_sender_counts(message_records(spark, folder))
    joined = per_sender.join(statuses, "senderId", "left").withColumn(
        "has_subscription", F.coalesce(F.col("subscribed"), F.lit(False))
    )
    return joined.groupBy("has_subscription", "status").agg(
        F.count_distinct("senderId").alias("senders"), F.sum("messages").alias("messages")
    )


def distinct_sender_counts(records: DataFrame) -> DataFrame:
    """Distinct messages per non-null sender, each message from its earliest fetch."""
    from feedloom.plans.messages import distinct_messages

    m = distinct_messages(records, ("senderId",)).where(F.col("senderId").isNotNull())
    return m.groupBy("senderId").agg(F.count(F.lit(1)).alias("messages"))


MESSAGING_BY_SUBSCRIPTION_STATUS_SQL = f"""
WITH {_SUBS_SQL}, {first_delivery_sql()},
st AS (SELECT DISTINCT userId, status FROM cursub),
ps AS (SELECT senderId, count(*) AS messages FROM msg1 WHERE senderId IS NOT NULL GROUP BY 1),
j AS (SELECT ps.senderId, ps.messages, st.status, st.userId IS NOT NULL AS has_subscription
      FROM ps LEFT JOIN st ON st.userId = ps.senderId)
SELECT has_subscription, status, count(DISTINCT senderId) AS senders, sum(messages) AS messages FROM j GROUP BY 1, 2
"""


# ------------------------------------------------------------ feed monitoring


def stale_user_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC fetch day: user records delivered, late stale versions, and unreadable update times.

    A record is *stale* when its readable ``updatedAt`` is older than the
    newest ``updatedAt`` delivered for the same id on an earlier fetch day;
    such versions must never overwrite the stored current row. The running
    maximum runs over one row per (id, fetch day), so a user with many
    versions adds rows per day, not per version.
    """
    from pyspark.sql import Window

    recs = user_records(spark, folder).select(
        F.col("id").alias("userId"), feed_time("updatedAt").alias("updatedAt"), utc_date("fetched_at").alias("fetch_day")
    )
    per_day = recs.groupBy("userId", "fetch_day").agg(F.max("updatedAt").alias("day_max"))
    earlier = Window.partitionBy("userId").orderBy("fetch_day").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_day.withColumn("seen_before", F.max("day_max").over(earlier)).select("userId", "fetch_day", "seen_before")
    return (
        recs.join(seen, ["userId", "fetch_day"])
        .groupBy("fetch_day")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count_if(F.col("updatedAt") < F.col("seen_before")).alias("stale"),
            F.count_if(F.col("updatedAt").isNull()).alias("unreadable"),
        )
    )


STALE_USER_REDELIVERIES_SQL = f"""
WITH r AS (SELECT id, {feed_time_sql('updatedAt')} AS upd, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day FROM user_records),
d AS (SELECT id, fetch_day, max(upd) AS m FROM r GROUP BY 1, 2),
s AS (SELECT id, fetch_day, max(m) OVER (PARTITION BY id ORDER BY fetch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d)
SELECT r.fetch_day, count(*) AS delivered, count(*) FILTER (WHERE r.upd < s.seen) AS stale,
       count(*) FILTER (WHERE r.upd IS NULL) AS unreadable
FROM r JOIN s USING (id, fetch_day) GROUP BY 1
"""


def subscription_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How current users move between subscription statuses, from one subscription to the next.

    The distinct subscriptions of each current user with a readable start
    date are ordered by start (then status, end date and amount); each
    consecutive pair is one transition from ``from_status`` to
    ``to_status``. Statuses compare as exact text, null included.
    """
    from pyspark.sql import Window

    subs = subscription_table(_current(spark, folder)).withColumn("start", feed_time("startDate"))
    subs = subs.where(F.col("start").isNotNull()).select("userId", "start", "status", "endDate", "amount").distinct()
    order = Window.partitionBy("userId").orderBy("start", "status", "endDate", "amount")
    pairs = subs.withColumn("from_status", F.lag("status").over(order)).withColumn("n", F.row_number().over(order))
    return (
        pairs.where(F.col("n") > 1)
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("userId").alias("users"))
    )


SUBSCRIPTION_STATUS_TRANSITIONS_SQL = f"""
WITH {_SUBS_SQL},
s AS (SELECT DISTINCT userId, {feed_time_sql('startDate')} AS start, status, endDate, amount FROM subs
      WHERE {feed_time_sql('startDate')} IS NOT NULL),
o AS (SELECT userId, status,
             lag(status) OVER (PARTITION BY userId ORDER BY start, status NULLS FIRST, endDate NULLS FIRST, amount NULLS FIRST) AS from_status,
             row_number() OVER (PARTITION BY userId ORDER BY start, status NULLS FIRST, endDate NULLS FIRST, amount NULLS FIRST) AS n
      FROM s)
SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT userId) AS users FROM o WHERE n > 1 GROUP BY 1, 2
"""
