"""The configured SQL suite gives the answers of the individual questions."""

from feedloom.plans import ingest, messages, reports, users


def rows(df, *columns):
    return sorted(map(str, (tuple(r) for r in df.select(*columns).collect())))


def test_suite_agrees_with_the_questions(spark, odd):
    found = reports.run_sql(spark, reports.curated_views(spark, odd), reports.STANDARD_SUITE)
    questions = {
        "messages_per_day": messages.messages_per_day, "users_never_messaged": users.users_never_messaged,
        "inactive_senders": users.inactive_senders, "duplicate_message_ids": messages.duplicate_message_ids,
        "duplicate_user_ids": users.duplicate_user_ids, "null_zip_cnt": users.null_zip_count,
        "null_income_cnt": users.null_income_count, "null_subs_status_cnt": users.null_subscription_status_count,
    }
    for name, question in questions.items():
        own = question(spark, odd)
        assert rows(found[name], *own.columns) == rows(own, *own.columns), name


def test_ingest_registers_the_views(spark, odd):
    stored = ingest.message_feed_ingest(spark, odd)
    assert spark.table("messages").count() == stored.count()
    stored = ingest.user_feed_ingest(spark, odd)
    assert spark.table("users").count() == stored.count()
    assert spark.table("subscriptions").count() >= spark.table("latest_subscriptions").count() > 0
