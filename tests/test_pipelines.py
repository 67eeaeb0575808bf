"""Curated tables, snapshots and archives, reports and the daily run, on the sample tables."""

import os

import pytest
from pyspark.sql import functions as F

from feedloom.plans import ingest, protected, reports
from feedloom.plans.ingest import FeedDelivery, FeedUnavailable, run_daily
from feedloom.sinks.writers import archive_path, read_archive, write_archive, write_table
from feedloom.sources.tables import message_records, user_records, vault_keys
from tests.compare import duck


def test_user_ingest_writes_stamped_recent_and_archive(spark, sf001):
    users = ingest.user_feed_ingest(spark, sf001)
    assert users.columns[-5:] == ["email_domain", "insert_date", "day", "month", "year"]
    assert {tuple(r) for r in users.select("insert_date", "day", "month", "year").distinct().collect()} == {
        ("20240401", "01", "04", "2024")
    }
    want = duck(sf001).execute(
        "SELECT count(*) FROM user_records u WHERE updatedAt IS NOT NULL"
    ).fetchone()[0]
    assert 0 < users.count() <= want


def test_stored_tokens_take_less_room_than_their_text(spark, scratch_dir):
    # Random text in the signs of encryption tokens, made up for the test.
    path = f"{scratch_dir}/tokens"
    tokens = spark.range(20_000).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 512))).alias("token"))
    write_table(tokens, path)
    stored = sum(os.path.getsize(f"{path}/{name}") for name in os.listdir(path) if name.endswith(".parquet"))
    assert stored < 0.85 * 20_000 * 88
    assert spark.read.parquet(path).exceptAll(tokens).count() == 0


def test_archive_rerun_replaces_only_its_day(spark, scratch_dir):
    root = f"{scratch_dir}/archive"
    df = spark.range(5).withColumn("insert_date", F.lit("x"))
    write_archive(df, root, "2024-04-01")
    write_archive(df, root, "2024-04-02")
    write_archive(df.limit(0), root, "2024-04-02")
    back = read_archive(spark, root)
    counts = {(r.year, r.month, r.day): r["count"] for r in back.groupBy("year", "month", "day").count().collect()}
    assert counts == {("2024", "04", "01"): 5}
    assert os.path.isdir(archive_path(root, "2024-04-02").replace("file:", ""))


def test_reports_have_fixed_columns_and_padding(spark, sf001):
    a = reports.analytics_report(spark, sf001)
    assert a.columns == list(reports.ANALYTICS_COLUMNS)
    rows = a.collect()
    assert rows[0].actv_sub_cnt != "" and all(r.actv_sub_cnt == "" for r in rows[1:])
    counts = [int(r.msg_cnt) for r in rows if r.msg_cnt != ""]
    assert counts == sorted(counts, reverse=True)
    lonely = [r.lonely_usrId for r in rows if r.lonely_usrId != ""]
    assert lonely == sorted(lonely)
    d = reports.dq_report(spark, sf001)
    assert d.columns == list(reports.DQ_COLUMNS)
    assert all(v is not None for r in d.collect() for v in r)


def test_daily_run_counts_and_failed_feed_stops_before_writing(spark, sf001, scratch_dir):
    feeds = {
        "users": FeedDelivery("users", user_records(spark, sf001)),
        "messages": FeedDelivery("messages", message_records(spark, sf001)),
    }
    keys = vault_keys(spark, sf001)
    out, prot = f"{scratch_dir}/curated", f"{scratch_dir}/protected"
    first = {r.dataset: r.rows for r in run_daily(feeds, keys, out, prot, "2024-04-01").collect()}
    assert len(first) == 14
    for name in ("user", "user_attributes", "user_subscription", "msg", "user_en", "msg_en"):
        assert first[f"{name}_recent"] == first[f"{name}_archive"]
    assert first["msg_recent"] == message_records(spark, sf001).count()
    failed = dict(feeds, messages=FeedDelivery("messages", None, healthy=False, error="503 Service Unavailable"))
    with pytest.raises(FeedUnavailable, match="messages"):
        run_daily(failed, keys, out, prot, "2024-04-02")
    assert not os.path.exists(archive_path(f"{out}/user/archive", "2024-04-02"))


def test_protected_copies_hide_plaintext(spark, sf001):
    users = protected.publish_protected_users(spark, sf001)
    assert not {"firstName", "lastName", "address"} & set(users.columns)
    assert users.where(F.col("address_en").startswith("gAAAAA") | F.col("address_en").isNull()).count() == users.count()
    rt = protected.protected_round_trip(spark, sf001)
    assert rt.columns == ["userId", "firstName", "lastName", "address", "date_end"]
    plain = ingest.user_feed_ingest(spark, sf001).select("userId", "firstName", "lastName", "address", F.col("email").alias("date_end"))
    assert sorted(map(tuple, rt.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_tamper_check_runs_without_interpreted_functions(spark, sf001):
    plan = protected.token_tamper_check(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan


def test_tamper_check_counts_every_body(spark, sf001):
    row = protected.token_tamper_check(spark, sf001).first()
    n = message_records(spark, sf001).where(F.col("message").isNotNull()).count()
    assert tuple(row) == (n, n, n, n)


def test_backfill_writes_one_folder_per_day_and_reads_back_text_parts(spark, scratch_dir):
    import datetime as dt

    from feedloom.sinks.writers import backfill_archive

    root = f"{scratch_dir}/backfill"
    rows = [(i, dt.date(2024, 4, 1 + i % 3)) for i in range(9)]
    backfill_archive(spark.createDataFrame(rows, "v long, d date"), root, "d")
    write_archive(spark.createDataFrame([(99,)], "v long"), root, "2024-04-03")
    back = read_archive(spark, root)
    assert dict(back.dtypes)["month"] == "string"
    counts = {r.day: r["count"] for r in back.groupBy("day").count().collect()}
    assert counts == {"01": 3, "02": 3, "03": 1}


def test_redaction_masks_and_counts(spark):
    # Made-up bodies with made-up addresses and numbers.
    bodies = ["x a.b@c.example.com1 y", "a@b.com1x@y.org +1 234-567 8901!", "a@b +123456", None, ""]
    once = protected.redact_messages(spark.createDataFrame([(b,) for b in bodies], "message string"))
    assert [tuple(r) for r in once.collect()] == [
        ("x [email]1 y", 1, 0),
        ("[email][email] [phone]!", 2, 1),
        ("a@b +123456", 0, 0),
        (None, 0, 0),
        ("", 0, 0),
    ]
    again = protected.redact_messages(once.select("message"))
    assert [r.message for r in again.collect()] == [r.message for r in once.collect()]


def test_long_bodies_do_not_stop_the_search_for_addresses(spark):
    # Made-up bodies: a host of 20,000 labels, a long run of letters, and the same without an address.
    bodies = ["a@" + "b1." * 20_000 + "org!", "x" * 200_000 + " a@b.org", "a@" + "b." * 20_000 + "1", "a@b.1.c.de.5"]
    found = protected.redact_messages(spark.createDataFrame([(b,) for b in bodies], "message string")).collect()
    assert [r.emails for r in found] == [1, 1, 0, 1]
    assert [found[0].message, found[1].message[-8:], found[3].message] == ["[email]!", " [email]", "[email].5"]


def test_keys_are_hidden_from_plans(spark, sf001):
    from feedloom.functions.fernet import fernet_encrypt
    from feedloom.plans.keys import active_key

    key = active_key(vault_keys(spark, sf001), "message")
    plan = spark.range(1).select(fernet_encrypt(F.lit("x").substr(F.lit(1), F.col("id").cast("int")), key))
    shown = plan._jdf.queryExecution().toString().lower()
    assert key.encryption.hex() not in shown and key.inner_pad.hex() not in shown
