"""What users may ask of their data, and a user table in which nobody can be singled out.

Requests are tables with one column, ``userId``. Ids match without leading and
trailing spaces; null and blank ids name nobody.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import utc_date
from feedloom.operators.replace import replace_partitions, staged
from feedloom.operators.stamps import PART_COLUMNS, RUN_DATE
from feedloom.plans._sql import current_users_sql
from feedloom.plans.ingest import register_user_views, write_reports
from feedloom.plans.users import current_users
from feedloom.session import fresh_dir
from feedloom.sinks.writers import publish, read_archive, restore_recent, write_archive, write_table
from feedloom.sources.tables import user_records

USER = ("userId",)
MESSAGE = ("senderId", "receiverId")
CURATED = {"user": USER, "user_attributes": USER, "user_subscription": USER, "msg": MESSAGE}
PROTECTED = {"user": USER, "msg": MESSAGE}


def named_users(requests: DataFrame) -> DataFrame:
    """The ids that ``requests`` name, each once and without edge spaces."""
    return requests.select(F.trim("userId").alias("userId")).where(F.col("userId") != "").distinct()


# ------------------------------------------------------------------ erasure


def flag_named(rows: DataFrame, id_columns: Sequence[str], named: DataFrame) -> DataFrame:
    """``rows`` with a column ``named``: whether one of their ids is among the ``named`` users."""
    for c in id_columns:
        hits = named.select(F.col("userId").alias(f"named_{c}"))
        rows = rows.join(hits, F.trim(c) == F.col(f"named_{c}"), "left")
    hits = [f"named_{c}" for c in id_columns]
    return rows.withColumn("named", reduce(or_, [F.col(h).isNotNull() for h in hits])).drop(*hits)


def without_named(rows: DataFrame, id_columns: Sequence[str], named: DataFrame) -> DataFrame:
    """The ``rows`` that carry no id of a ``named`` user."""
    return flag_named(rows, id_columns, named).where(~F.col("named")).drop("named")


def erase_from_recent(
    spark: SparkSession, path: str, archive: str, id_columns: Sequence[str], named: DataFrame
) -> tuple[int, int]:
    """Rewrite a recent copy without the named users' rows; return the rows before and the rows erased.

    The archive has lost these rows already, so the copy is written from its
    run date there. If that day does not hold as many rows as must stay, they
    are taken from the copy itself.
    """
    rows = spark.read.parquet(path)
    found = flag_named(rows.select(*id_columns), id_columns, named).agg(F.count("*"), F.count_if("named")).first()
    if found[1]:
        run = rows.select(*PART_COLUMNS).first()
        same_day = reduce(and_, [F.col(c) == run[c] for c in PART_COLUMNS])
        if read_archive(spark, archive).where(same_day).count() == found[0] - found[1]:
            restore_recent(spark, path, archive, dt.date(int(run.year), int(run.month), int(run.day)))
        else:
            with staged(without_named(rows, id_columns, named)) as kept:
                write_table(kept, path)
    return tuple(found)


def erase_from_archive(spark: SparkSession, root: str, id_columns: Sequence[str], named: DataFrame) -> tuple[int, int]:
    """Rewrite those days of an archive that hold rows of named users; return the rows before and the rows erased.

    Two counts per archived day come to the driver, and no rows.
    """
    rows = read_archive(spark, root)
    ids = flag_named(rows.select(*id_columns, *PART_COLUMNS), id_columns, named)
    days = ids.groupBy(*PART_COLUMNS).agg(F.count("*").alias("rows"), F.count_if("named").alias("erased")).collect()
    touched = [f"{d.year}-{d.month}-{d.day}" for d in days if d.erased]
    if touched:
        affected = rows.where(F.concat_ws("-", *PART_COLUMNS).isin(touched))
        replace_partitions(without_named(affected, id_columns, named), root, *PART_COLUMNS)
    # A day without remaining rows is not among the replaced ones.
    nothing = spark.createDataFrame([], rows.drop(*PART_COLUMNS).schema)
    for d in days:
        if d.rows == d.erased:
            write_archive(nothing, root, dt.date(int(d.year), int(d.month), int(d.day)))
    return sum(d.rows for d in days), sum(d.erased for d in days)


def erase_users(requests: DataFrame, out_root: str, protected_root: str) -> DataFrame:
    """Erase the requested users from everything that daily runs stored, and account for the rows.

    Recent copies, all archived days and the protected copies lose the rows
    that carry a named id; other rows stay as they were, repeats included. The
    two reports list user ids, so they are built anew from what is left.
    Returns ``dataset``, ``rows_before``, ``rows_erased`` and ``rows_left``,
    the last counted in storage afterwards. A run that was stopped can be
    repeated; doing the same requests again erases nothing.
    """
    spark = requests.sparkSession
    named = named_users(requests).persist()
    outcome = []
    for root, datasets, suffix in ((out_root, CURATED, ""), (protected_root, PROTECTED, "_en")):
        for name, id_columns in datasets.items():
            recent, archive = f"{root}/{name}/recent", f"{root}/{name}/archive"
            found = erase_from_archive(spark, archive, id_columns, named)
            outcome.append((f"{name}{suffix}_archive", *found, read_archive(spark, archive).count()))
            found = erase_from_recent(spark, recent, archive, id_columns, named)
            outcome.append((f"{name}{suffix}_recent", *found, spark.read.parquet(recent).count()))
    named.unpersist()
    left = {name: spark.read.parquet(f"{out_root}/{name}/recent") for name in CURATED}
    register_user_views(left)
    left["msg"].createOrReplaceTempView("messages")
    write_reports(left, out_root)
    return spark.createDataFrame(outcome, "dataset string, rows_before long, rows_erased long, rows_left long")


# ------------------------------------------------------------------ export

EXPORT_SCHEMA = "userId string, role string, recordId string, fetched_at timestamp, record string"
EXPORT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def concerning(records: DataFrame, roles: dict[str, str], named: DataFrame) -> DataFrame:
    """Delivered records once for each role (role: id column) in which they concern a named user."""
    parties = F.array(*[F.struct(F.trim(c).alias("userId"), F.lit(role).alias("role")) for role, c in roles.items()])
    content = F.struct(*[c for c in records.columns if c != "fetched_at"])
    rows = records.select(F.inline(parties), F.col("id").alias("recordId"), "fetched_at", content.alias("record"))
    return rows.join(named, "userId").withColumn("record", F.to_json("record"))


def export_user_data(requests: DataFrame, users: DataFrame, messages: DataFrame, folder: str) -> DataFrame:
    """Write everything delivered about each requested user as JSON lines to ``<folder>/userId=<id>``; return it as stored.

    One line per delivered user record, and per message sent or received; a
    message to oneself gives two. A user with very many messages is spread
    over several files by several tasks.
    """
    named = named_users(requests)
    found = concerning(users, {"user": "id"}, named).unionByName(
        concerning(messages, {"sender": "senderId", "receiver": "receiverId"}, named)
    )
    found.hint("rebalance", "userId").write.partitionBy("userId").options(**EXPORT_TIMES).json(folder)
    stored = users.sparkSession.read.schema(EXPORT_SCHEMA).options(**EXPORT_TIMES).json(folder)
    return stored.select("userId", "role", "recordId", "fetched_at", "record")


# ------------------------------------------------------------------ anonymous publication

# What a row shows, from the most to the least detailed level.
LEVELS = (("birth_year", "zip_area", "country"), ("birth_year", "country"), ("country",))


def publish_anonymous_users(spark: SparkSession, folder: str, run_date: str = RUN_DATE, least: int = 5) -> DataFrame:
    """Publish current users with only as much personal detail as at least ``least`` users share.

    Each row appears at the first level at which enough of the users not yet
    published show the same values (null equals null); rows that fit no level
    are left out. The output holds no id, name, e-mail or address.
    """
    left = current_users(user_records(spark, folder)).select(
        "userId", F.year(utc_date("birthDate")).alias("birth_year"), F.substring("zipCode", 1, 2).alias("zip_area"), "country",
        "profile.isSmoking", "profile.income",
    ).persist()
    kept, levels = [left], []
    for level, shown in enumerate(LEVELS, 1):
        groups = left.groupBy(*[F.col(c).alias(f"same_{c}") for c in shown]).agg(F.count_distinct("userId").alias("users"))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in shown])
        large = groups.where(F.col("users") >= least)
        values = [(F.col(c) if c in shown else F.lit(None).cast(left.schema[c].dataType)).alias(c) for c in LEVELS[0]]
        levels.append(left.join(large, same, "left_semi").select(F.lit(level).alias("level"), *values, "isSmoking", "income"))
        left = left.join(large, same, "left_anti").persist()
        kept.append(left)
    root = f"{fresh_dir(spark, 'protected')}/user_anonymous"
    try:
        stored = publish(reduce(DataFrame.unionByName, levels), f"{root}/recent", f"{root}/archive", run_date)
    finally:
        for table in kept:
            table.unpersist()
    return stored.select("level", *LEVELS[0], "isSmoking", "income")


PUBLISH_ANONYMOUS_USERS_SQL = f"""
WITH {current_users_sql()},
p AS (SELECT userId, CAST(year(birthDate_ts) AS INTEGER) AS y, left(zipCode, 2) AS z, country AS c,
             profile.isSmoking AS isSmoking, profile.income AS income FROM cur),
g1 AS (SELECT y, z, c FROM p GROUP BY ALL HAVING count(DISTINCT userId) >= 5),
r1 AS (SELECT * FROM p WHERE NOT EXISTS (FROM g1 WHERE (g1.y, g1.z, g1.c) IS NOT DISTINCT FROM (p.y, p.z, p.c))),
g2 AS (SELECT y, c FROM r1 GROUP BY ALL HAVING count(DISTINCT userId) >= 5),
r2 AS (SELECT * FROM r1 WHERE NOT EXISTS (FROM g2 WHERE (g2.y, g2.c) IS NOT DISTINCT FROM (r1.y, r1.c))),
g3 AS (SELECT c FROM r2 GROUP BY ALL HAVING count(DISTINCT userId) >= 5)
SELECT 1 AS level, y AS birth_year, z AS zip_area, c AS country, isSmoking, income
FROM p WHERE EXISTS (FROM g1 WHERE (g1.y, g1.z, g1.c) IS NOT DISTINCT FROM (p.y, p.z, p.c))
UNION ALL SELECT 2, y, NULL, c, isSmoking, income
FROM r1 WHERE EXISTS (FROM g2 WHERE (g2.y, g2.c) IS NOT DISTINCT FROM (r1.y, r1.c))
UNION ALL SELECT 3, NULL, NULL, c, isSmoking, income FROM r2 WHERE EXISTS (FROM g3 WHERE g3.c IS NOT DISTINCT FROM r2.c)
"""
