"""Looking up encryption keys in the key store table.

Every lookup also hides key literals from printed plans, so no job that uses
a key can forget to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.fernet import FernetKey, redact_keys


def active_key(keys: DataFrame, purpose: str) -> FernetKey:
    """The one key of ``purpose`` that is not retired; read once per job."""
    redact_keys(keys.sparkSession)
    rows = keys.where((F.col("purpose") == purpose) & F.col("retired_at").isNull()).select("key").limit(2).collect()
    if len(rows) != 1:
        raise LookupError(f"expected exactly one active key for purpose {purpose!r}, found {len(rows)}")
    return FernetKey(rows[0].key)


def named_key(keys: DataFrame, name: str) -> FernetKey:
    """The key called ``name``, retired or not."""
    redact_keys(keys.sparkSession)
    rows = keys.where(F.col("key_name") == name).select("key").limit(2).collect()
    if len(rows) != 1:
        raise LookupError(f"expected exactly one key named {name!r}, found {len(rows)}")
    return FernetKey(rows[0].key)
