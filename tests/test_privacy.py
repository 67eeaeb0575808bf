"""Erasing and exporting users, the anonymous user table, and accounts of one person."""

import json
import pathlib

import pytest

from feedloom.plans import privacy
from feedloom.plans.ingest import FeedDelivery, run_daily
from feedloom.plans.privacy import PUBLISH_ANONYMOUS_USERS_SQL, erase_users, export_user_data, publish_anonymous_users
from feedloom.sinks.writers import publish, read_archive, write_archive
from feedloom.sources.tables import message_records, user_records, vault_keys
from tests.compare import assert_same, duck


def test_erasure_leaves_no_trace_and_repeats_to_nothing(spark, odd, scratch_dir):
    users, messages = user_records(spark, odd), message_records(spark, odd)
    feeds = {"users": FeedDelivery("users", users), "messages": FeedDelivery("messages", messages)}
    out, protected = f"{scratch_dir}/curated", f"{scratch_dir}/protected"
    run_daily(feeds, vault_keys(spark, odd), out, protected, "2024-04-01")
    stored = spark.read.parquet(f"{out}/msg/recent")
    sender = stored.where("trim(senderId) <> ''").groupBy("senderId").count().orderBy("count", ascending=False).first().senderId.strip()
    archive = f"{out}/msg/archive"
    kept_day = stored.drop("day", "month", "year").where("senderId IS NULL AND receiverId IS NULL")
    unnamed_rows = kept_day.count()
    write_archive(kept_day, archive, "2024-03-30")
    own = stored.drop("day", "month", "year").where(stored.senderId == sender)
    own_rows = own.count()
    write_archive(own, archive, "2024-03-31")  # a day with nothing but the sender's messages
    named = f"trim(senderId) = '{sender}' OR trim(receiverId) = '{sender}'"
    before, hit = stored.count(), stored.where(named).count()

    requests = spark.createDataFrame([(f" {sender} ",), (sender,), (None,), ("",)], "userId string")
    done = {r.dataset: tuple(r)[1:] for r in erase_users(requests, out, protected).collect()}
    assert len(done) == 12 and hit > 0
    assert done["msg_recent"] == done["msg_en_recent"] == done["msg_en_archive"] == (before, hit, before - hit)
    assert done["msg_archive"][1] == hit + own_rows
    assert all(b == e + left for b, e, left in done.values())
    assert read_archive(spark, archive).where(named).count() == 0
    assert read_archive(spark, archive).where("day = '30'").count() == unnamed_rows
    # No file of any output names the user any more, the reports included.
    reports = [f.read_text() for f in pathlib.Path(out).rglob("*.csv")]
    assert reports and not any(sender in line.split(",") for text in reports for line in text.splitlines())
    again = erase_users(requests, out, protected).collect()
    assert all(r.rows_erased == 0 and r.rows_left == done[r.dataset][2] for r in again)


@pytest.mark.parametrize("archived_again", [False, True])
def test_erasure_writes_the_recent_copy_from_the_archive(spark, scratch_dir, archived_again, monkeypatch):
    staged_copies, stage = [], privacy.staged
    monkeypatch.setattr(privacy, "staged", lambda rows: staged_copies.append(rows) or stage(rows))
    rows = [("1", "2", "a"), ("2", "1", "b"), ("2", "3", "c"), ("2", "3", "c"), (None, " 1", "d"), (None, None, "e")]
    messages = spark.createDataFrame(rows, "senderId string, receiverId string, message string")
    recent, archive = f"{scratch_dir}/recent", f"{scratch_dir}/archive"
    before = publish(messages, recent, archive, "2024-04-01")
    columns = before.columns
    if archived_again:  # the day's archive no longer holds the rows of the recent copy
        write_archive(before.drop("day", "month", "year").limit(0), archive, "2024-04-01")
    named = spark.createDataFrame([("1",)], "userId string")
    privacy.erase_from_archive(spark, archive, privacy.MESSAGE, named)
    assert privacy.erase_from_recent(spark, recent, archive, privacy.MESSAGE, named) == (6, 3)
    left = spark.read.parquet(recent)
    assert left.columns == columns and sorted(r.message for r in left.collect()) == ["c", "c", "e"]
    assert len(staged_copies) == archived_again


def test_export_holds_each_record_in_every_role(spark, odd, scratch_dir):
    users, messages = user_records(spark, odd), message_records(spark, odd)
    ids = duck(odd).execute("SELECT DISTINCT trim(id, ' ') FROM user_records WHERE trim(id, ' ') LIKE '%3'").fetchall()
    requests = spark.createDataFrame([*ids, (None,), (" ",)], "userId string")
    found = export_user_data(requests, users, messages, f"{scratch_dir}/export")
    want = """
        WITH ids AS (SELECT DISTINCT trim(id, ' ') AS userId FROM user_records WHERE trim(id, ' ') LIKE '%3'),
        r AS (SELECT trim(id, ' ') AS userId, 'user' AS role, id AS recordId, fetched_at FROM user_records
              UNION ALL SELECT trim(senderId, ' '), 'sender', id, fetched_at FROM message_records
              UNION ALL SELECT trim(receiverId, ' '), 'receiver', id, fetched_at FROM message_records)
        SELECT r.* FROM r JOIN ids USING (userId)"""
    assert_same(found.drop("record"), duck(odd), want)
    for row in found.where("role <> 'user'").limit(50).collect():
        record = json.loads(row.record)
        assert record["id"] == row.recordId and record[f"{row.role}Id"].strip(" ") == row.userId
    folders = {f.name for f in pathlib.Path(f"{scratch_dir}/export").glob("userId=*")}
    assert folders == {f"userId={r.userId}" for r in found.select("userId").distinct().collect()}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_anonymous_rows_stand_for_five_users(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(publish_anonymous_users(spark, folder), duck(folder), PUBLISH_ANONYMOUS_USERS_SQL)
