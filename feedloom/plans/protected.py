"""Protected publication: personal columns replaced by Fernet tokens, and proofs that it works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.fernet import open_token, token_bytes
from feedloom.functions.text import EMAIL_PATTERN, PHONE_PATTERN
from feedloom.operators.protect import decrypt_columns, encrypt_columns, rotate_columns
from feedloom.plans.ingest import (
    PERSONAL_MESSAGE_COLUMNS,
    PERSONAL_USER_COLUMNS,
    RUN_DATE,
    user_table_of,
)
from feedloom.plans.keys import active_key, named_key
from feedloom.plans.messages import message_table
from feedloom.plans.users import current_users
from feedloom.session import fresh_dir
from feedloom.sinks.writers import publish
from feedloom.sources.tables import message_records, user_records, vault_keys


def _users(spark: SparkSession, folder: str) -> DataFrame:
    """The curated user rows, never stored in the clear by the jobs here."""
    return user_table_of(current_users(user_records(spark, folder)))


def publish_protected_users(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Publish the current user table with names and address as tokens under the active ``pii`` key."""
    key = active_key(vault_keys(spark, folder), "pii")
    users = _users(spark, folder)
    root = fresh_dir(spark, "protected")
    return publish(encrypt_columns(users, PERSONAL_USER_COLUMNS, key), f"{root}/user/recent", f"{root}/user/archive", run_date)


def publish_protected_messages(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Publish the message table with bodies as tokens under the active ``message`` key."""
    key = active_key(vault_keys(spark, folder), "message")
    msgs = message_table(message_records(spark, folder))
    root = fresh_dir(spark, "protected")
    return publish(encrypt_columns(msgs, PERSONAL_MESSAGE_COLUMNS, key), f"{root}/msg/recent", f"{root}/msg/archive", run_date)


def redact_messages(messages: DataFrame) -> DataFrame:
    """Mask e-mail addresses, then phone numbers, in the bodies; add how many of each were masked."""
    without_emails = F.regexp_replace("message", EMAIL_PATTERN, "[email]")
    return messages.withColumns(
        {
            "message": F.regexp_replace(without_emails, PHONE_PATTERN, "[phone]"),
            "emails": F.coalesce(F.regexp_count("message", F.lit(EMAIL_PATTERN)), F.lit(0)),
            "phones": F.coalesce(F.regexp_count(without_emails, F.lit(PHONE_PATTERN)), F.lit(0)),
        }
    )


def publish_redacted_messages(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Publish a readable message table with e-mail addresses and phone numbers masked."""
    root = f"{fresh_dir(spark, 'protected')}/msg_redacted"
    masked = redact_messages(message_table(message_records(spark, folder)))
    return publish(masked, f"{root}/recent", f"{root}/archive", run_date)


def protected_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt personal user columns, store as Parquet, read back and decrypt to the exact plaintext.

    ``date_end`` (a copy of ``email``) is an unrelated column whose name
    merely contains the suffix; it keeps its name and value.
    """
    key = active_key(vault_keys(spark, folder), "pii")
    users = _users(spark, folder).withColumn("date_end", F.col("email"))
    path = f"{fresh_dir(spark, 'round-trip')}/user_en"
    encrypt_columns(users, PERSONAL_USER_COLUMNS, key).write.parquet(path)
    stored = spark.read.parquet(path)
    back = decrypt_columns(stored, ["firstName_en", "lastName", "address_en"], key)
    return back.select("userId", "firstName", "lastName", "address", "date_end")


def tamper(token: F.Column, position: int = 30) -> F.Column:
    """The token with its ``position``-th character (1-based) replaced by a different URL-safe one."""
    ch = F.substring(token, position, 1)
    other = F.when(ch == F.lit("A"), F.lit("B")).otherwise(F.lit("A"))
    rest = token.substr(F.lit(position + 1), F.length(token))
    return F.concat(F.substring(token, 1, position - 1), other, rest)


def token_tamper_check(spark: SparkSession, folder: str, wrong_key_name: str = "pii-2023") -> DataFrame:
    """Decryption accepts intact tokens and refuses altered tokens and wrong keys, over every body."""
    keys = vault_keys(spark, folder)
    key = active_key(keys, "message")
    wrong = named_key(keys, wrong_key_name)
    bodies = message_records(spark, folder).where(F.col("message").isNotNull())
    tokens = encrypt_columns(bodies.select("message", F.col("message").alias("body")), ["body"], key)
    # A generator binds the decoded tokens, so that the checks see the same bytes and run as generated code.
    decoded = F.struct(token_bytes("body_en").alias("token"), token_bytes(tamper(F.col("body_en"))).alias("altered"))
    return tokens.select("message", F.inline(F.array(decoded))).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(open_token(F.col("token"), key, strict=False) == F.col("message")).alias("intact_ok"),
        F.count_if(open_token(F.col("altered"), key, strict=False).isNull()).alias("tampered_rejected"),
        F.count_if(open_token(F.col("token"), wrong, strict=False).isNull()).alias("wrong_key_rejected"),
    )


def key_rotation_reencrypt(
    spark: SparkSession, folder: str, old_key_name: str = "pii-2023"
) -> DataFrame:
    """Re-encrypt the protected user columns from a retired key to the active ``pii`` key."""
    keys = vault_keys(spark, folder)
    old, new = named_key(keys, old_key_name), active_key(keys, "pii")
    users = _users(spark, folder)
    under_old = encrypt_columns(users.select("userId", *PERSONAL_USER_COLUMNS), PERSONAL_USER_COLUMNS, old)
    path = f"{fresh_dir(spark, 'rotation')}/user_en"
    under_old.write.parquet(path)
    token_cols = [f"{c}_en" for c in PERSONAL_USER_COLUMNS]
    return rotate_columns(spark.read.parquet(path), token_cols, old, new)
