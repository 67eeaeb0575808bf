"""Properties of the core operators on generated inputs."""

import base64
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.operators.latest import latest_per_key
from feedloom.operators.positional import side_by_side
from feedloom.operators.protect import decrypt_columns, encrypt_columns

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
KEY = base64.urlsafe_b64encode(bytes(range(100, 132))).decode()  # made up for the test

keys = st.sampled_from(["1", "2", " 2", "3", None])
times = st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.datetime(2024, 1, 1 + d, tzinfo=dt.timezone.utc)))


@SETTINGS
@given(st.lists(st.tuples(keys, times, st.integers(0, 3)), max_size=25))
def test_latest_per_key_is_idempotent_and_keeps_ties(spark, rows):
    df = spark.createDataFrame(rows, "k string, t timestamp, x int")
    once = latest_per_key(df, "k", "t")
    twice = latest_per_key(once, "k", "t")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    best = {}
    for k, t, _ in rows:
        if t is not None:
            best[k] = max(best.get(k, t), t)
    want = sorted(
        [(k, t.replace(tzinfo=None), x) for k, t, x in rows if t is not None and t == best[k]], key=repr
    )
    assert sorted(map(tuple, once.collect()), key=repr) == want


subscriptions = st.one_of(
    st.none(),
    st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["2024-01-01", "2023-05-05"])), st.none(),
                       st.one_of(st.none(), st.sampled_from(["Active", "Trial"])), st.one_of(st.none(), st.floats(-5, 5))), max_size=4),
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=15))
def test_decrypt_undoes_encrypt(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    back = decrypt_columns(encrypt_columns(df, ["v"], KEY), ["v"], KEY)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(st.lists(st.integers(0, 30), min_size=1, max_size=4))
def test_side_by_side_is_as_long_as_its_longest_input(spark, sizes):
    frames = [
        (spark.range(n).select(F.col("id").cast("string").alias(f"c{i}")), [f"c{i}"]) for i, n in enumerate(sizes)
    ]
    out = side_by_side(frames).collect()
    assert len(out) == max(max(sizes), 1) or (max(sizes) == 0 and len(out) == 0)
    for i, n in enumerate(sizes):
        column = [r[f"c{i}"] for r in out]
        assert column[:n] == sorted((str(x) for x in range(n)))
        assert all(v == "" for v in column[n:])


def test_latest_per_key_plans_no_window(spark):
    df = spark.createDataFrame([("1", dt.datetime(2024, 1, 1))], "k string, t timestamp")
    plan = latest_per_key(df, "k", "t")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and ("LeftSemi" in plan)


def test_decryption_plans_no_python(spark):
    df = spark.createDataFrame([("a",)], "v string")
    plan = decrypt_columns(encrypt_columns(df, ["v"], KEY), ["v"], KEY)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
