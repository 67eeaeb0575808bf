"""Sessions split at gaps longer than the limit, whatever the bucket size."""

import datetime as dt

from feedloom.operators.sessions import sessionize

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, 23, 0, tzinfo=UTC)


def _at(minutes, seconds=0):
    return BASE + dt.timedelta(minutes=minutes, seconds=seconds)


# Made-up events: "a" chains 30-minute gaps across midnight and hours,
# then a gap of 30 minutes and one second; "b" has one event; nulls are ignored.
EVENTS = [
    ("a", _at(0)), ("a", _at(30)), ("a", _at(60)), ("a", _at(90)), ("a", _at(120, 1)), ("a", _at(121)),
    ("b", _at(5)), (None, _at(5)), ("a", None),
]


def _sessions(spark, bucket_seconds):
    df = spark.createDataFrame(EVENTS, "k string, t timestamp")
    out = sessionize(df, "k", "t", 30 * 60, bucket_seconds=bucket_seconds)
    return sorted((r.k, r.session_start, r.session_end, r.events) for r in out.collect())


def test_exact_gap_stays_and_longer_gap_splits(spark):
    got = _sessions(spark, 3600)
    assert [(k, n) for k, _, _, n in got] == [("a", 4), ("a", 2), ("b", 1)]


def test_bucket_size_does_not_change_sessions(spark):
    want = _sessions(spark, 10**9)
    for bucket in (60, 600, 3600, 86400):
        assert _sessions(spark, bucket) == want
