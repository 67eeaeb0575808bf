"""Fernet tokens built from native Spark expressions."""

import base64
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from feedloom.functions.fernet import fernet_decrypt, fernet_encrypt, fernet_token_length, fernet_token_length_col
from feedloom.operators.protect import decrypt_columns, encrypt_columns, rotate_columns

# The public Fernet specification's test vector; its key is not a secret.
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = (
    "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="
)
# Made-up keys for the test.
OTHER_KEY = base64.urlsafe_b64encode(bytes(range(32))).decode()
THIRD_KEY = base64.urlsafe_b64encode(bytes(range(32, 64))).decode()

VALUES = [None, "", "a" * 15, "a" * 16, "a" * 17, " edge spaces ", "héllo wörld 😀👍🏽", "x" * 6000]


def test_spec_vector_decrypts(spark):
    df = spark.createDataFrame([(SPEC_TOKEN,)], "t string")
    assert df.select(fernet_decrypt("t", SPEC_KEY).alias("p")).first().p == "hello"


def test_round_trip_lengths_and_mac(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string").repartition(3)
    enc = df.select("v", fernet_encrypt("v", SPEC_KEY).alias("t"), fernet_token_length_col("v").alias("n"))
    rows = enc.select("v", "t", "n", fernet_decrypt("t", SPEC_KEY).alias("back")).collect()
    signing = base64.urlsafe_b64decode(SPEC_KEY)[:16]
    for r in rows:
        assert r.back == r.v
        if r.v is None:
            assert r.t is None
            continue
        assert len(r.t) == fernet_token_length(len(r.v.encode())) == r.n
        raw = base64.urlsafe_b64decode(r.t)
        assert raw[0] == 0x80
        assert hmac.new(signing, raw[:-32], hashlib.sha256).digest() == raw[-32:]


def test_equal_values_get_different_tokens(spark):
    df = spark.createDataFrame([("same",)] * 50, "v string")
    assert df.select(fernet_encrypt("v", SPEC_KEY).alias("t")).distinct().count() == 50


def test_wrong_key_and_tampering_are_refused(spark):
    df = spark.createDataFrame([("secret text",)], "v string").select(fernet_encrypt("v", SPEC_KEY).alias("t"))
    assert df.select(fernet_decrypt("t", OTHER_KEY, strict=False).alias("p")).first().p is None
    flipped = df.select(
        F.concat(F.substring("t", 1, 29), F.when(F.substring("t", 30, 1) == "A", "B").otherwise("A"), F.expr("substring(t, 31)")).alias("t")
    )
    assert flipped.select(fernet_decrypt("t", SPEC_KEY, strict=False).alias("p")).first().p is None
    with pytest.raises(Exception):
        flipped.select(fernet_decrypt("t", SPEC_KEY).alias("p")).collect()
    junk = spark.createDataFrame([("not a token",)], "t string")
    assert junk.select(fernet_decrypt("t", SPEC_KEY, strict=False).alias("p")).first().p is None


def test_columns_round_trip_through_parquet(spark, scratch_dir):
    rows = [(str(i), v, v, "x@y.z") for i, v in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "id string, firstName string, address string, date_end string")
    enc = encrypt_columns(df, ["firstName", "address"], SPEC_KEY)
    assert enc.columns == ["id", "date_end", "firstName_en", "address_en"]
    enc.write.parquet(f"{scratch_dir}/enc")
    back = decrypt_columns(spark.read.parquet(f"{scratch_dir}/enc"), ["firstName", "address_en"], SPEC_KEY)
    assert back.columns == ["id", "date_end", "firstName", "address"]
    got = {r.id: (r.firstName, r.address, r.date_end) for r in back.collect()}
    assert got == {str(i): (v, v, "x@y.z") for i, v in enumerate(VALUES)}


def test_rotation_moves_tokens_to_the_new_key(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    under_old = df.select("v", fernet_encrypt("v", OTHER_KEY).alias("v_en"))
    rotated = rotate_columns(under_old, ["v_en"], OTHER_KEY, THIRD_KEY)
    got = rotated.select(
        "v", fernet_decrypt("v_en", THIRD_KEY).alias("new"), fernet_decrypt("v_en", OTHER_KEY, strict=False).alias("old")
    ).collect()
    for r in got:
        assert r.new == r.v
        assert r.old is None


def test_encryption_plans_no_python(spark):
    df = spark.createDataFrame([("v",)], "v string").select(fernet_encrypt("v", SPEC_KEY).alias("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tokens_stay_on_one_line_without_a_search_of_every_character(spark):
    tokens = encrypt_columns(spark.createDataFrame([(v,) for v in VALUES], "v string"), ["v"], SPEC_KEY)
    plan = tokens._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan and "regexp_replace(" not in plan
    found = [r.v_en for r in tokens.collect() if r.v_en]
    assert sorted(map(len, found)) == sorted(fernet_token_length(len(v.encode())) for v in VALUES if v is not None)
    assert not any(set(t) & set("+/\r\n") for t in found)
