"""Approximate answers checked against exact brute-force counts on the sample tables."""

from pyspark.sql import functions as F
from tests.compare import duck

from feedloom.plans import approx
from feedloom.plans._sql import feed_time_sql
from feedloom.sources.tables import message_records


def test_top_senders_meet_the_share_bounds(spark, sf001):
    got = {r.senderId: r.est_share for r in approx.approx_top_senders(spark, sf001).collect()}
    exact = dict(
        duck(sf001).execute(
            "SELECT senderId, count(*) / sum(count(*)) OVER () FROM message_records WHERE senderId IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for sender, share in exact.items():
        if share >= 0.01:
            assert sender in got
        if share < 0.005:
            assert sender not in got
    for sender, est in got.items():
        assert abs(est - exact[sender]) <= 0.1 * exact[sender]
    assert max(exact.values()) > 0.05


def test_distinct_senders_within_five_percent(spark, sf001):
    got = {r.day: r.approx_senders for r in approx.approx_daily_active_senders(spark, sf001).collect()}
    t = feed_time_sql("createdAt")
    exact = dict(
        duck(sf001).execute(
            f"SELECT CAST({t} AS DATE), count(DISTINCT senderId) FROM message_records "
            f"WHERE senderId IS NOT NULL AND {t} IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_length_quantiles_within_rank_bounds(spark, sf001):
    t = feed_time_sql("createdAt")
    lengths = {}
    for day, n in duck(sf001).execute(
        f"SELECT CAST({t} AS DATE), length(message) FROM message_records WHERE message IS NOT NULL AND {t} IS NOT NULL"
    ).fetchall():
        lengths.setdefault(day, []).append(n)
    for r in approx.message_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r.day])
        n = len(values)
        assert r.messages == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_rolling_active_users_are_close_to_exact_counts(spark, sf001):
    t = feed_time_sql("createdAt")
    exact = duck(sf001).execute(f"""
        WITH a AS (SELECT DISTINCT CAST({t} AS DATE) AS day, unnest([senderId, receiverId]) AS id FROM message_records),
        k AS (SELECT * FROM a WHERE day IS NOT NULL AND id IS NOT NULL)
        SELECT d.day, count(DISTINCT id) FILTER (WHERE k.day = d.day), count(DISTINCT id) FILTER (WHERE k.day > d.day - 7), count(DISTINCT id)
        FROM (SELECT DISTINCT day FROM k) d JOIN k ON k.day <= d.day AND k.day > d.day - 28 GROUP BY 1
    """).fetchall()
    found = {r.day: r[1:] for r in approx.rolling_active_users(spark, sf001).collect()}
    assert found.keys() == {day for day, *_ in exact}
    assert all(abs(a - b) <= 0.05 * b for day, *counts in exact for a, b in zip(found[day], counts, strict=True))


def test_summaries_do_not_depend_on_how_messages_are_delivered(spark, sf001, scratch_dir):
    messages = message_records(spark, sf001)
    once, bit_by_bit = f"{scratch_dir}/once", f"{scratch_dir}/bits"
    approx.add_activity(messages, once)
    for i in (0, 1, 2, 2):  # the last part comes twice
        approx.add_activity(messages.where(F.pmod(F.xxhash64("id"), F.lit(3)) == i), bit_by_bit)
    a, b = (sorted(approx.active_users(spark.read.parquet(p)).collect()) for p in (once, bit_by_bit))
    assert [r.day for r in a] == [r.day for r in b]
    assert all(abs(x - y) <= 0.01 * x + 1 for r, s in zip(a, b, strict=True) for x, y in zip(r[1:], s[1:], strict=True))
