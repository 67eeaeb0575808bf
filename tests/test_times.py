import datetime as dt

from pyspark.sql import functions as F

from feedloom.functions.times import feed_time, utc_date

UTC = dt.timezone.utc


def test_feed_time_shapes(spark):
    cases = {
        "2024-01-05T10:11:12.345Z": dt.datetime(2024, 1, 5, 10, 11, 12, 345000, UTC),
        "2024-01-05T10:11:12": dt.datetime(2024, 1, 5, 10, 11, 12, tzinfo=UTC),
        "2024-01-05T10:11:12+00:00": dt.datetime(2024, 1, 5, 10, 11, 12, tzinfo=UTC),
        "2024-01-05 10:11:12": dt.datetime(2024, 1, 5, 10, 11, 12, tzinfo=UTC),
        "2024-01-05 10:11:12Z": None,
        "2024-01-05 10:11:12.5": None,
        "0000-00-00T00:00:00Z": None,
        "2024-02-30T00:00:00Z": None,
        "32/13/2024": None,
        "05/17/2024": None,
        "N/A": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", F.unix_micros(feed_time("t")).alias("ts")).collect()}
    for text, want in cases.items():
        expected = None if want is None else int(want.timestamp() * 1_000_000)
        assert got[text] == expected, text


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([("2024-01-05T02:00:00Z",)], "t string").select(
            utc_date(feed_time("t")).alias("d")
        ).first()
        assert row.d == dt.date(2024, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
