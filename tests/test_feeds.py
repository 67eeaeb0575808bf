"""Feed replies: health, landing, parsing with quarantine, and fetching through a transport."""

import pytest

# Made-up replies: a good array, a cut-off array, an error object, an empty
# array, an array of non-objects, a failed request and a timeout.
REPLIES = [
    (1, "https://api.test/v1/messages", 200, None, '[{"id": "a", "message": "h\\u00e9\\r\\nx", "extra": 1}, {"id": "b", "senderId": null}]'),
    (2, "https://api.test/v1/messages", 200, None, '[{"id": "c"}, {"id": "d", "mess'),
    (3, "https://api.test/v1/messages", 200, None, '{"error": "nope"}'),
    (4, "https://api.test/v1/messages", 200, None, "[]"),
    (5, "https://api.test/v1/messages", 200, None, "[1, 2]"),
    (6, "https://api.test/v1/messages", 503, "503 Service Unavailable", None),
    (7, "https://api.test/v1/users", None, "timeout", None),
]
SCHEMA = "fetch_id long, endpoint string, status_code int, error string, body string"


REQUEST_LOG = "fetch_id long, endpoint string, page int, requested_at timestamp, status_code int, error string, body string"


def test_a_delivery_needs_a_valid_reply_for_every_page(spark):
    import datetime as dt

    from feedloom.plans.ingest import delivery_from_responses

    at = dt.datetime(2024, 4, 1, 2, 0, tzinfo=dt.timezone.utc)
    # All requests of an endpoint ask for page 1, so the good reply makes up for the others.
    log = [(fid, ep, 1, at, st, err, body) for fid, ep, st, err, body in REPLIES]
    messages = delivery_from_responses(spark.createDataFrame(log, REQUEST_LOG), "messages")
    assert messages.healthy
    assert sorted(r.id for r in messages.records.collect()) == ["a", "b"]
    assert "fetched_at" in messages.records.columns
    users = delivery_from_responses(spark.createDataFrame(log, REQUEST_LOG), "users")
    assert not users.healthy and users.records is None and "timeout" in users.error
    cut_off = (8, "https://api.test/v1/messages", 2, at, 200, None, '[{"id": "e"')
    partial = delivery_from_responses(spark.createDataFrame([*log, cut_off], REQUEST_LOG), "messages")
    assert not partial.healthy and "page 2: no valid body" in partial.error and "page 1" not in partial.error


def test_a_missing_page_leaves_the_earlier_snapshot(spark, sf001, scratch_dir):
    import datetime as dt

    from feedloom.plans.ingest import FeedDelivery, FeedUnavailable, delivery_from_responses, run_daily
    from feedloom.sources.tables import user_records, vault_keys

    at = dt.datetime(2024, 4, 1, 2, 0, tzinfo=dt.timezone.utc)
    url = "https://api.test/messages"
    log = [(1, url, 1, at, 200, None, '[{"id": "a"}]'), (2, url, 2, at, 503, "503 Service Unavailable", None)]
    spark.range(3).write.parquet(f"{scratch_dir}/curated/user/recent")
    feeds = {
        "users": FeedDelivery("users", user_records(spark, sf001)),
        "messages": delivery_from_responses(spark.createDataFrame(log, REQUEST_LOG), "messages"),
    }
    with pytest.raises(FeedUnavailable, match="page 2: 503"):
        run_daily(feeds, vault_keys(spark, sf001), f"{scratch_dir}/curated", f"{scratch_dir}/protected", "2024-04-01")
    assert spark.read.parquet(f"{scratch_dir}/curated/user/recent").count() == 3


def test_a_missing_page_takes_nothing_from_the_pages_delivered(spark, caplog):
    import datetime as dt

    from feedloom.plans.ingest import updates_from_responses

    days = [dt.datetime(2024, 4, d, 2, 0, tzinfo=dt.timezone.utc) for d in (1, 2)]
    url = "https://api.test/messages"
    log = [
        (1, url, 1, days[0], 200, None, '[{"id": "a"}]'),
        (2, url, 2, days[0], None, "timeout", None),
        (3, url, 1, days[1], None, "timeout", None),
        (4, url, 1, days[1], 200, None, '[{"id": "b"}]'),
    ]
    found = updates_from_responses(spark.createDataFrame(log, REQUEST_LOG), "messages")
    assert found.healthy and sorted(r.id for r in found.records.collect()) == ["a", "b"]
    assert [r.getMessage() for r in caplog.records if "not delivered" in r.getMessage()] == [f"{url}: page 2 of 2024-04-01 was not delivered"]
    assert not updates_from_responses(spark.createDataFrame(log[1:3], REQUEST_LOG), "messages").healthy
