"""Curating the feeds into stored tables: the user and message pipelines and the daily run.

Outputs of one run, under an output root and a protected root:

=====================  =========================================  ==========
dataset                path                                       format
=====================  =========================================  ==========
user                   ``<out>/user/{recent,archive}``            Parquet
user_attributes        ``<out>/user_attributes/{recent,archive}`` Parquet
user_subscription      ``<out>/user_subscription/...``            Parquet
msg                    ``<out>/msg/{recent,archive}``             Parquet
analytics_op           ``<out>/analytics_op/recent``              CSV
dq_op                  ``<out>/dq_op/recent``                     CSV
user_en, msg_en        ``<protected>/{user,msg}/{recent,archive}`` Parquet
=====================  =========================================  ==========

Archives hold one ``year=/month=/day=`` folder per run date.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.email import email_domain
from feedloom.operators.protect import encrypt_columns
from feedloom.operators.stamps import RUN_DATE, STAMP_COLUMNS
from feedloom.plans.keys import active_key
from feedloom.plans.messages import message_table
from feedloom.plans.users import TIME_COLUMNS, attribute_table, current_users, subscription_table
from feedloom.session import fresh_dir
from feedloom.sinks.writers import publish
from feedloom.sources.tables import message_records, user_records, vault_keys

log = logging.getLogger(__name__)

PERSONAL_USER_COLUMNS = ("firstName", "lastName", "address")
PERSONAL_MESSAGE_COLUMNS = ("message",)


def user_table_of(current: DataFrame) -> DataFrame:
    """The curated user table: current rows without nested columns, plus ``email_domain``."""
    return current.drop("profile", "subscription").withColumn("email_domain", email_domain("email"))


def times_last(users: DataFrame) -> DataFrame:
    """The stored column order: the parsed times follow the other feed columns, ``email_domain`` comes last."""
    last = (*TIME_COLUMNS, "email_domain")
    return users.select(*[c for c in users.columns if c not in last], *last)


def ingest_users(records: DataFrame, out_root: str, run_date: str | dt.date) -> dict[str, DataFrame]:
    """Write user, user_attributes and user_subscription as recent snapshot plus dated archive.

    The current rows are computed once and kept (memory, spilling to disk)
    for the three writes; a lost executor recomputes its partitions.
    Returns the recent copies as read back from storage, which are also
    registered as views for the report queries.
    """
    current = current_users(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = {
            "user": publish(
                times_last(user_table_of(current)), f"{out_root}/user/recent", f"{out_root}/user/archive", run_date
            ),
            "user_attributes": publish(
                attribute_table(current),
                f"{out_root}/user_attributes/recent",
                f"{out_root}/user_attributes/archive",
                run_date,
            ),
            "user_subscription": publish(
                subscription_table(current),
                f"{out_root}/user_subscription/recent",
                f"{out_root}/user_subscription/archive",
                run_date,
            ),
        }
    finally:
        current.unpersist()
    register_user_views(out)
    return out


def ingest_messages(records: DataFrame, out_root: str, run_date: str | dt.date) -> DataFrame:
    """Write the message table as recent snapshot plus dated archive, repeats kept, and register it as ``messages``."""
    stored = publish(message_table(records), f"{out_root}/msg/recent", f"{out_root}/msg/archive", run_date)
    stored.createOrReplaceTempView("messages")
    return stored


def user_feed_ingest(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The user pipeline over the whole user feed; returns the stamped user table."""
    out = fresh_dir(spark, "curated")
    return ingest_users(user_records(spark, folder), out, run_date)["user"]


def message_feed_ingest(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The message pipeline over the whole message feed; returns the stamped message table."""
    out = fresh_dir(spark, "curated")
    return ingest_messages(message_records(spark, folder), out, run_date)


def unstamped(df: DataFrame) -> DataFrame:
    return df.drop(*STAMP_COLUMNS)


def register_user_views(tables: dict[str, DataFrame]) -> None:
    """Register the curated user tables for the report queries."""
    from feedloom.plans.users import current_subscription_rows

    tables["user"].createOrReplaceTempView("users")
    tables["user_attributes"].createOrReplaceTempView("user_attributes")
    tables["user_subscription"].createOrReplaceTempView("subscriptions")
    current_subscription_rows(tables["user_subscription"]).createOrReplaceTempView("latest_subscriptions")


# ------------------------------------------------------------------ daily run


@dataclass
class FeedDelivery:
    """One feed's delivery for a run: its records, or the reason it failed."""

    name: str
    records: DataFrame | None
    healthy: bool = True
    error: str | None = None


class FeedUnavailable(RuntimeError):
    """A feed failed; the run stopped before writing anything."""

    def __init__(self, feed: str, error: str | None):
        super().__init__(f"feed {feed!r} is unavailable: {error or 'unhealthy response'}")
        self.feed = feed


DATASETS = (
    "user_recent",
    "user_archive",
    "user_attributes_recent",
    "user_attributes_archive",
    "user_subscription_recent",
    "user_subscription_archive",
    "msg_recent",
    "msg_archive",
    "analytics_op_recent",
    "dq_op_recent",
    "user_en_recent",
    "user_en_archive",
    "msg_en_recent",
    "msg_en_archive",
)


def dataset_paths(out_root: str, protected_root: str, run_date: str | dt.date) -> dict[str, tuple[str, str]]:
    """Dataset name -> (path, format) of every output of a run."""
    from feedloom.sinks.writers import archive_path

    paths = {}
    for name in ("user", "user_attributes", "user_subscription", "msg"):
        paths[f"{name}_recent"] = (f"{out_root}/{name}/recent", "parquet")
        paths[f"{name}_archive"] = (archive_path(f"{out_root}/{name}/archive", run_date), "parquet")
    paths["analytics_op_recent"] = (f"{out_root}/analytics_op/recent", "csv")
    paths["dq_op_recent"] = (f"{out_root}/dq_op/recent", "csv")
    for name, base in (("user_en", "user"), ("msg_en", "msg")):
        paths[f"{name}_recent"] = (f"{protected_root}/{base}/recent", "parquet")
        paths[f"{name}_archive"] = (archive_path(f"{protected_root}/{base}/archive", run_date), "parquet")
    return paths


def dataset_counts(spark: SparkSession, paths: dict[str, tuple[str, str]]) -> DataFrame:
    """Rows stored in each dataset, read back from storage (lazy)."""
    parts = []
    for name in DATASETS:
        path, fmt = paths[name]
        if fmt == "csv":
            df = spark.read.option("header", "true").option("multiLine", "true").csv(path)
        else:
            df = spark.read.parquet(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_reports(curated: dict[str, DataFrame], out_root: str) -> None:
    """Write the analytics and the quality report over the curated tables, as read back from storage."""
    from feedloom.plans.reports import build_analytics_report, build_dq_report
    from feedloom.operators.positional import POS
    from feedloom.sinks.writers import write_report

    tables = {name: unstamped(table) for name, table in curated.items()}
    user, attributes, subscriptions, msg = (tables[n] for n in ("user", "user_attributes", "user_subscription", "msg"))
    write_report(build_analytics_report(msg, user, subscriptions), f"{out_root}/analytics_op/recent", order_by=POS)
    write_report(build_dq_report(user, attributes, subscriptions, msg), f"{out_root}/dq_op/recent", order_by=POS)


def run_daily(
    feeds: dict[str, FeedDelivery],
    keys: DataFrame,
    out_root: str,
    protected_root: str,
    run_date: str | dt.date,
) -> DataFrame:
    """One daily run: users, messages, analytics report, quality report, protected copies.

    Both feeds are checked before any write; an unhealthy feed raises
    :class:`FeedUnavailable` naming it, leaving every earlier output as it
    was. Returns the rows stored per dataset.
    """
    for name in ("users", "messages"):
        feed = feeds[name]
        if not feed.healthy or feed.records is None:
            raise FeedUnavailable(name, feed.error)
    spark = feeds["users"].records.sparkSession
    pii_key = active_key(keys, "pii")
    message_key = active_key(keys, "message")

    curated = ingest_users(feeds["users"].records, out_root, run_date)
    msg = ingest_messages(feeds["messages"].records, out_root, run_date)

    write_reports({**curated, "msg": msg}, out_root)

    publish(
        encrypt_columns(unstamped(curated["user"]), PERSONAL_USER_COLUMNS, pii_key),
        f"{protected_root}/user/recent",
        f"{protected_root}/user/archive",
        run_date,
    )
    publish(
        encrypt_columns(unstamped(msg), PERSONAL_MESSAGE_COLUMNS, message_key),
        f"{protected_root}/msg/recent",
        f"{protected_root}/msg/archive",
        run_date,
    )
    return dataset_counts(spark, dataset_paths(out_root, protected_root, run_date))


def daily_run(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The daily run over the whole feed tables as one delivery; rows stored per dataset."""
    root = fresh_dir(spark, "daily")
    feeds = {
        "users": FeedDelivery("users", user_records(spark, folder)),
        "messages": FeedDelivery("messages", message_records(spark, folder)),
    }
    return run_daily(feeds, vault_keys(spark, folder), f"{root}/curated", f"{root}/protected", run_date)


def delivered_records(replies: DataFrame, kind: str) -> DataFrame:
    """The records of every valid reply of one feed kind, with their request time as ``fetched_at``."""
    from feedloom.sources.feeds import parse_feed

    times = replies.select("fetch_id", F.col("requested_at").alias("fetched_at"))
    return parse_feed(replies, kind).records.join(times, "fetch_id").drop("fetch_id", "pos")


def delivery_from_responses(responses: DataFrame, kind: str) -> FeedDelivery:
    """A run's delivery of one feed kind (``users`` or ``messages``) from its API replies.

    Each record's ``fetched_at`` is its request time. A requested page counts
    as delivered once any reply to it was healthy and held a valid JSON array.
    The delivery is unhealthy, naming the missing pages, unless every page was
    delivered: part of a feed must not replace a full snapshot. Only the
    failed pages' numbers and errors come to the driver.
    """
    from feedloom.sources.feeds import delivers_page, endpoint_kind

    replies = responses.where(endpoint_kind("endpoint") == F.lit(kind))
    pages = replies.groupBy("endpoint", "page").agg(
        F.bool_or(delivers_page()).alias("delivered"), F.max("error").alias("error")
    )
    missing = pages.where(~F.col("delivered")).orderBy("endpoint", "page").collect()
    if missing:
        reasons = "; ".join(f"{r.endpoint} page {r.page}: {r.error or 'no valid body'}" for r in missing)
        return FeedDelivery(kind, None, healthy=False, error=f"missing {reasons}")
    if replies.isEmpty():
        return FeedDelivery(kind, None, healthy=False, error="no reply")
    return FeedDelivery(kind, delivered_records(replies, kind))


def updates_from_responses(responses: DataFrame, kind: str) -> FeedDelivery:
    """Everything that a request log of many days delivered of one feed kind, page by page.

    Each delivered page is an update: users are merged to their newest
    version and messages add up. So a missing page takes away nothing that
    other pages or days delivered; it is named in the program's log. The
    delivery is unhealthy only when no page at all was delivered.
    """
    from feedloom.functions.times import utc_date
    from feedloom.sources.feeds import delivers_page, endpoint_kind

    replies = responses.where(endpoint_kind("endpoint") == F.lit(kind))
    pages = replies.groupBy("endpoint", utc_date("requested_at").alias("day"), "page").agg(F.bool_or(delivers_page()).alias("delivered"))
    for r in pages.where(~F.col("delivered")).orderBy("endpoint", "day", "page").collect():
        log.warning("%s: page %s of %s was not delivered", r.endpoint, r.page, r.day)
    if replies.where(delivers_page()).isEmpty():
        return FeedDelivery(kind, None, healthy=False, error="no page delivered")
    return FeedDelivery(kind, delivered_records(replies, kind))


def daily_run_from_replies(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The daily run fed by the whole API request log, every delivered page merged as an update."""
    from feedloom.sources.tables import feed_responses

    responses = feed_responses(spark, folder)
    feeds = {kind: updates_from_responses(responses, kind) for kind in ("users", "messages")}
    root = fresh_dir(spark, "daily-replies")
    return run_daily(feeds, vault_keys(spark, folder), f"{root}/curated", f"{root}/protected", run_date)
