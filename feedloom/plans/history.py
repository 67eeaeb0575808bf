"""How users, subscriptions and data quality developed, and what is known of each user now."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.times import feed_time, utc_date
from feedloom.operators.latest import latest_per_key
from feedloom.operators.temporal import as_of_join
from feedloom.plans._sql import current_users_sql, feed_time_sql
from feedloom.plans.users import _SUBS_SQL, current_subscription_rows, current_users, subscription_table, user_table
from feedloom.sources.tables import message_records, user_records

# ------------------------------------------------------------ user versions


def user_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every user with the time span in which it was valid; repeated deliveries merge.

    Spans come from a narrow table of each user's distinct update times, so
    the ordered window never holds the wide rows of an often-changed user.
    """
    rows = user_table(user_records(spark, folder)).where(F.col("updatedAt").isNotNull())
    feed = [c for c in rows.columns if c != "fetched_at"]
    versions = rows.groupBy(*feed).agg(F.min("fetched_at").alias("first_fetched_at"))
    by_user = Window.partitionBy("user").orderBy("valid_from")
    spans = (
        rows.select(F.col("userId").alias("user"), F.col("updatedAt").alias("valid_from"))
        .distinct()
        .withColumns({"version": F.row_number().over(by_user), "valid_to": F.lead("valid_from").over(by_user)})
    )
    same = F.col("userId").eqNullSafe(F.col("user")) & (F.col("updatedAt") == F.col("valid_from"))
    rest = [c for c in feed if c not in ("userId", "updatedAt")]
    return versions.join(spans, same).select("userId", "version", "valid_from", "valid_to", *rest, "first_fetched_at")


USER_VERSION_HISTORY_SQL = f"""
WITH u AS (SELECT id AS userId, {feed_time_sql('updatedAt')} AS valid_from, {feed_time_sql('createdAt')} AS createdAt,
                  {feed_time_sql('birthDate')} AS birthDate, firstName, lastName, email, address, zipCode, city, country,
                  profile, subscription, fetched_at FROM user_records),
v AS (SELECT * EXCLUDE (fetched_at), min(fetched_at) AS first_fetched_at FROM u WHERE valid_from IS NOT NULL GROUP BY ALL),
s AS (SELECT userId, valid_from, CAST(row_number() OVER w AS INTEGER) AS version, lead(valid_from) OVER w AS valid_to
      FROM (SELECT DISTINCT userId, valid_from FROM v) WINDOW w AS (PARTITION BY userId ORDER BY valid_from))
SELECT v.userId, s.version, v.valid_from, s.valid_to, v.* EXCLUDE (userId, valid_from)
FROM v JOIN s ON v.userId IS NOT DISTINCT FROM s.userId AND v.valid_from = s.valid_from
"""



def messages_with_sender_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its sender's version, city and country as they stood when it was sent."""
    versions = user_version_history(spark, folder).groupBy(F.col("userId").alias("senderId"), "valid_from", "version")
    states = versions.agg(F.min("city").alias("city"), F.min("country").alias("country"))
    messages = message_records(spark, folder).select(
        F.col("id").alias("msgId"), "senderId", feed_time("createdAt").alias("sent_at")
    )
    found = as_of_join(messages, states, "senderId", "sent_at", "valid_from")
    return found.select("msgId", "senderId", "sent_at", "state.version", "state.city", "state.country")


MESSAGES_WITH_SENDER_VERSION_SQL = f"""
WITH h AS ({USER_VERSION_HISTORY_SQL}),
v AS (SELECT userId, version, valid_from, min(city) AS city, min(country) AS country FROM h GROUP BY ALL),
m AS (SELECT id AS msgId, senderId, {feed_time_sql('createdAt')} AS sent_at FROM message_records)
SELECT msgId, senderId, sent_at, version, city, country FROM m ASOF LEFT JOIN v ON m.senderId = v.userId AND m.sent_at >= v.valid_from
"""


def user_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch day: the rows that entered or left the current user table, with their number of copies.

    A row enters on the day it is delivered if no newer version of its user is
    known by then, and leaves on the day that a newer one arrives. Those days
    come from a narrow table with a row per user and fetch day, so no day's
    table is built in full.
    """
    rows = user_table(user_records(spark, folder)).withColumn("fetch_day", utc_date("fetched_at")).drop("fetched_at")
    rows = rows.where(F.col("updatedAt").isNotNull())
    by_user = Window.partitionBy("user").orderBy("day")
    newest = (
        rows.groupBy(F.col("userId").alias("user"), F.col("fetch_day").alias("day"))
        .agg(F.max("updatedAt").alias("delivered"))
        .withColumn("newest", F.max("delivered").over(by_user))
    )
    # The day on which each newest version was replaced, if it was.
    reigns = newest.groupBy("user", "newest").agg(F.min("day").alias("day"))
    reigns = reigns.select("user", "newest", "day", F.lead("day").over(by_user).alias("until"))
    same = F.col("userId").eqNullSafe(F.col("user")) & (F.col("updatedAt") == F.col("newest"))
    current = rows.join(reigns, same).where(F.col("until").isNull() | (F.col("fetch_day") < F.col("until")))
    entered = F.struct(F.col("fetch_day"), F.lit("added").alias("change"))
    left = F.struct(F.col("until").alias("fetch_day"), F.lit("removed").alias("change"))
    table = [c for c in rows.columns if c != "fetch_day"]
    events = current.select(*table, F.explode(F.array(entered, left)).alias("e")).where("e.fetch_day is not null")
    return events.groupBy("e.fetch_day", "e.change", *table).agg(F.count("*").alias("copies")).select("fetch_day", "change", "copies", *table)


USER_CHANGE_LOG_SQL = f"""
WITH u AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS d, id AS userId, {feed_time_sql('createdAt')} AS createdAt,
                  {feed_time_sql('updatedAt')} AS updatedAt, {feed_time_sql('birthDate')} AS birthDate, firstName, lastName, email, address,
                  zipCode, city, country, profile, subscription FROM user_records),
days AS (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM user_records),
t AS (SELECT day, u.* EXCLUDE (d) FROM days JOIN u ON u.d <= day AND updatedAt IS NOT NULL
      QUALIFY updatedAt = max(updatedAt) OVER (PARTITION BY day, userId)),
n AS (SELECT *, count(*) AS n FROM t GROUP BY ALL),
shifted AS (SELECT (SELECT min(day) FROM days WHERE day > n.day) AS day, n.* EXCLUDE (day) FROM n),
delta AS (SELECT * FROM n UNION ALL SELECT * REPLACE (-n AS n) FROM shifted WHERE day IS NOT NULL),
c AS (SELECT * EXCLUDE (n), sum(n) AS n FROM delta GROUP BY ALL)
SELECT day AS fetch_day, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(n) AS BIGINT) AS copies, * EXCLUDE (day, n)
FROM c WHERE n <> 0
"""

# ------------------------------------------------------- subscription months


def _month_number(time: str) -> Column:
    day = utc_date(time)
    return F.year(day) * 12 + F.month(day) - 1


def subscription_base_by_month(spark: SparkSession, folder: str, last_year: int = 2024, last_month: int = 3) -> DataFrame:
    """Per month up to the last one: subscriptions started, ended, and running at its end with their amount.

    A subscription runs at the end of every month from its start's month to
    the one before its end's. Listing those months is combined before the
    shuffle, which then moves a row per month and task.
    """
    last = last_year * 12 + last_month - 1
    rows = subscription_table(current_users(user_records(spark, folder))).distinct()
    dated = rows.select(feed_time("startDate").alias("start"), feed_time("endDate").alias("end"), "amount")
    subs = dated.where(F.col("start").isNotNull()).select(
        _month_number("start").alias("first"), _month_number("end").alias("ended"), "amount"
    )
    until = F.least(F.coalesce(F.col("ended") - 1, F.lit(last)), F.lit(last))
    none = F.lit(0)
    start = F.struct(F.col("first").alias("m"), F.lit(1).alias("started"), none.alias("ended"), none.alias("running"))
    end = F.struct(F.col("ended").alias("m"), none.alias("started"), F.lit(1).alias("ended"), none.alias("running"))
    months = F.when(F.col("first") <= until, F.sequence("first", until)).otherwise(F.array().cast("array<int>"))
    running = F.transform(
        months, lambda m: F.struct(m.alias("m"), none.alias("started"), none.alias("ended"), F.lit(1).alias("running"))
    )
    events = subs.select("amount", F.explode(F.concat(F.array(start, end), running)).alias("e")).select("amount", "e.*")
    per_month = events.groupBy("m").agg(
        *[F.sum(c).alias(c) for c in ("started", "ended", "running")],
        F.sum(F.when(F.col("running") == 1, F.col("amount"))).alias("running_amount"),
    )
    first = subs.agg(F.min("first").alias("first")).where(F.col("first") <= last)
    spine = first.select(F.explode(F.sequence("first", F.lit(last))).alias("m"))
    return spine.join(per_month, "m", "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("month"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("started", "ended", "running")],
        F.coalesce("running_amount", F.lit(0.0)).alias("running_amount"),
    )


SUBSCRIPTION_BASE_BY_MONTH_SQL = f"""
WITH {_SUBS_SQL},
d AS (SELECT {feed_time_sql('startDate')} AS s, {feed_time_sql('endDate')} AS e, amount FROM (SELECT DISTINCT * FROM subs)),
m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(s))::TIMESTAMP FROM d), TIMESTAMP '2024-03-01', INTERVAL 1 MONTH)) AS a)
SELECT strftime(a, '%Y-%m') AS month, count(*) FILTER (WHERE s >= a AND s < a + INTERVAL 1 MONTH) AS started,
       count(*) FILTER (WHERE e >= a AND e < a + INTERVAL 1 MONTH) AS ended,
       count(*) FILTER (WHERE s < a + INTERVAL 1 MONTH AND (e IS NULL OR e >= a + INTERVAL 1 MONTH)) AS running,
       coalesce(sum(amount) FILTER (WHERE s < a + INTERVAL 1 MONTH AND (e IS NULL OR e >= a + INTERVAL 1 MONTH)), 0) AS running_amount
FROM m, d WHERE s IS NOT NULL GROUP BY a
"""

# ---------------------------------------------------------- activity profile


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current user: country, whether a subscription is active, and messaging activity."""
    current = current_users(user_records(spark, folder))
    users = current.groupBy("userId").agg(F.min("country").alias("country"))
    latest = current_subscription_rows(subscription_table(current))
    active = latest.where(F.col("status") == "Active").select("userId").distinct().withColumn("active", F.lit(True))
    messages = message_records(spark, folder).select("id", "senderId", "receiverId", feed_time("createdAt").alias("at"))
    sent = messages.groupBy(F.col("senderId").alias("userId")).agg(
        F.count_distinct("id").alias("sent"), F.max("at").alias("last_sent_at")
    )
    received = messages.groupBy(F.col("receiverId").alias("userId")).agg(F.count_distinct("id").alias("received"))
    pairs = messages.where(F.col("senderId") != F.col("receiverId")).select("senderId", "receiverId").distinct()
    both_ways = pairs.union(pairs.select("receiverId", "senderId")).distinct()
    contacts = both_ways.groupBy(F.col("senderId").alias("userId")).agg(F.count("*").alias("contacts"))
    wide = reduce(lambda a, b: a.join(b, "userId", "left"), [active, sent, received, contacts], users)
    return wide.select(
        "userId",
        "country",
        F.coalesce("active", F.lit(False)).alias("active_subscription"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("sent", "received", "contacts")],
        "last_sent_at",
    )


USER_ACTIVITY_PROFILE_SQL = f"""
WITH {_SUBS_SQL},
c AS (SELECT senderId AS a, receiverId AS b FROM message_records UNION SELECT receiverId, senderId FROM message_records),
p AS (SELECT userId, min(country) AS country FROM cur GROUP BY 1)
SELECT userId, country, userId IN (SELECT userId FROM cursub WHERE status = 'Active') AS active_subscription,
       (SELECT count(DISTINCT id) FROM message_records WHERE senderId = userId) AS sent,
       (SELECT count(DISTINCT id) FROM message_records WHERE receiverId = userId) AS received,
       (SELECT count(*) FROM c WHERE a = userId AND b <> userId) AS contacts,
       (SELECT max({feed_time_sql('createdAt')}) FROM message_records WHERE senderId = userId) AS last_sent_at
FROM p
"""

# ------------------------------------------------------ re-identification risk

PLAIN_PERSONAL_COLUMNS = ("birthDate", "zipCode", "city", "country")


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """For each set of plain personal columns: how many users its values single out, or nearly do.

    Only value combinations with fewer than five users are joined back to the
    users, so common values (one country, say) never gather in one task.
    """
    names = PLAIN_PERSONAL_COLUMNS
    users = current_users(user_records(spark, folder)).select("userId", *names).distinct()
    sets = [s for n in range(1, len(names) + 1) for s in combinations(names, n)]
    views = [
        F.struct(F.lit("+".join(s)).alias("column_set"), *[(F.col(c) if c in s else F.lit(None)).alias(c) for c in names])
        for s in sets
    ]
    held = users.select("userId", F.explode(F.array(*views)).alias("v")).select("userId", "v.*").distinct()
    sizes = held.groupBy("column_set", *names).agg(F.count("*").alias("size"))
    total = sizes.groupBy("column_set").agg(F.count("*").alias("combinations"))
    rare = sizes.where("size < 5").select("size", *[F.col(c).alias(f"rare_{c}") for c in ("column_set", *names)])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"rare_{c}")) for c in ("column_set", *names)])
    least = held.join(rare, same).groupBy("column_set", "userId").agg(F.min("size").alias("least"))
    exposed = least.groupBy("column_set").agg(
        F.count_if(F.col("least") == 1).alias("unique_users"), F.count("*").alias("users_below_5")
    )
    every = spark.createDataFrame([("+".join(s),) for s in sets], "column_set string")
    counts = ("combinations", "unique_users", "users_below_5")
    out = every.join(total, "column_set", "left").join(exposed, "column_set", "left")
    return out.select("column_set", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def _risk_sql(columns: tuple[str, ...]) -> str:
    keys = ", ".join(columns)
    same = " AND ".join(f"h.{c} IS NOT DISTINCT FROM n.{c}" for c in columns)
    return f"""
SELECT '{'+'.join(columns)}' AS column_set, (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM p)) AS combinations,
       count(DISTINCT h.userId) FILTER (WHERE n.size = 1) AS unique_users, count(DISTINCT h.userId) FILTER (WHERE n.size < 5) AS users_below_5
FROM p h JOIN (SELECT {keys}, count(DISTINCT userId) AS size FROM p GROUP BY ALL) n ON {same}"""


REIDENTIFICATION_RISK_SQL = (
    f"WITH {current_users_sql()}, p AS (SELECT userId, birthDate_ts AS birthDate, zipCode, city, country FROM cur)"
    + " UNION ALL ".join(_risk_sql(s) for n in range(1, 5) for s in combinations(PLAIN_PERSONAL_COLUMNS, n))
)

# ------------------------------------------------------------ quality by day


def dq_check_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ten data-quality checks on each day's delivery: rows checked and failures per day and check."""
    delivered = user_table(user_records(spark, folder)).withColumn("run_date", utc_date("fetched_at"))
    current = latest_per_key(delivered.where(F.col("run_date").isNotNull()), ["run_date", "userId"], "updatedAt")
    subs = F.coalesce("subscription", F.array().cast(current.schema["subscription"].dataType))
    placeholder = (F.size(subs) == 0).cast("int")

    def missing(c: str) -> Column:
        return F.count_if(F.col(c).isNull())

    def missing_in_subscriptions(field: str) -> Column:
        return F.sum(placeholder + F.size(F.filter(subs, lambda s: s[field].isNull())))

    users = current.groupBy("run_date").agg(
        F.count("*").alias("users"),
        F.sum(placeholder + F.size(subs)).alias("subscriptions"),
        missing("zipCode").alias("null_zip_cnt"),
        missing("profile.gender").alias("null_gendr_cnt"),
        missing("profile.income").alias("null_income_cnt"),
        missing_in_subscriptions("amount").alias("null_subs_amt_cnt"),
        missing_in_subscriptions("status").alias("null_subs_status_cnt"),
        missing("city").alias("null_city_cnt"),
        missing("address").alias("null_addr_cnt"),
        missing("country").alias("null_cntry_cnt"),
    )

    def repeated(rows: DataFrame, key: str, name: str) -> DataFrame:
        per_key = rows.groupBy("run_date", key).agg(F.count("*").alias("n"))
        return per_key.groupBy("run_date").agg(F.count_if(F.col("n") > 1).alias(name), F.sum("n").alias(f"{name}_rows"))

    messages = message_records(spark, folder).select("id", utc_date("fetched_at").alias("run_date"))
    repeated_messages = repeated(messages.where(F.col("run_date").isNotNull()), "id", "dup_msgId_cnt")
    repeated_users = repeated(current, "userId", "dup_usrId_cnt")
    # A day counts even if none of its user rows has a readable update time.
    days = delivered.select("run_date").union(messages.select("run_date")).where(F.col("run_date").isNotNull()).distinct()
    wide = reduce(lambda a, b: a.join(b, "run_date", "left"), [users, repeated_users, repeated_messages], days)
    looked_at = {
        "null_zip_cnt": "users",
        "dup_msgId_cnt": "dup_msgId_cnt_rows",
        "dup_usrId_cnt": "users",
        "null_gendr_cnt": "users",
        "null_income_cnt": "users",
        "null_subs_amt_cnt": "subscriptions",
        "null_subs_status_cnt": "subscriptions",
        "null_city_cnt": "users",
        "null_addr_cnt": "users",
        "null_cntry_cnt": "users",
    }

    def number(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    checks = [
        F.struct(F.lit(name).alias("check_name"), number(rows).alias("rows_checked"), number(name).alias("failures"))
        for name, rows in looked_at.items()
    ]
    return wide.select("run_date", F.inline(F.array(*checks)))


DQ_CHECK_HISTORY_SQL = f"""
WITH u AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS run_date, {feed_time_sql('updatedAt')} AS t FROM user_records),
cur AS (SELECT * FROM u WHERE t IS NOT NULL QUALIFY t = max(t) OVER (PARTITION BY run_date, id)),
s AS (SELECT run_date, unnest(CASE WHEN subscription IS NULL OR len(subscription) = 0
                                   THEN [NULL::STRUCT(startDate VARCHAR, endDate VARCHAR, status VARCHAR, amount DOUBLE)]
                                   ELSE subscription END) AS s FROM cur),
m AS (SELECT id, CAST(timezone('UTC', fetched_at) AS DATE) AS run_date FROM message_records),
f AS (
  SELECT run_date, unnest(['null_zip_cnt', 'null_gendr_cnt', 'null_income_cnt', 'null_city_cnt', 'null_addr_cnt', 'null_cntry_cnt']) AS check_name,
         1 AS n, unnest([zipCode IS NULL, profile.gender IS NULL, profile.income IS NULL, city IS NULL, address IS NULL, country IS NULL])::INT AS bad FROM cur
  UNION ALL SELECT run_date, unnest(['null_subs_amt_cnt', 'null_subs_status_cnt']), 1, unnest([s.amount IS NULL, s.status IS NULL])::INT FROM s
  UNION ALL SELECT run_date, 'dup_usrId_cnt', count(*), (count(*) > 1)::INT FROM cur GROUP BY run_date, id
  UNION ALL SELECT run_date, 'dup_msgId_cnt', count(*), (count(*) > 1)::INT FROM m GROUP BY run_date, id
  UNION ALL SELECT run_date, unnest(['null_zip_cnt', 'dup_msgId_cnt', 'dup_usrId_cnt', 'null_gendr_cnt', 'null_income_cnt', 'null_subs_amt_cnt',
                                     'null_subs_status_cnt', 'null_city_cnt', 'null_addr_cnt', 'null_cntry_cnt']), 0, 0
            FROM (SELECT run_date FROM u UNION SELECT run_date FROM m)
)
SELECT run_date, check_name, CAST(sum(n) AS BIGINT) AS rows_checked, CAST(sum(bad) AS BIGINT) AS failures
FROM f WHERE run_date IS NOT NULL GROUP BY ALL
"""
