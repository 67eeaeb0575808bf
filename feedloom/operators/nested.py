"""Splitting nested columns into child tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_struct(df: DataFrame, keys: str | Sequence[str], struct_col: str) -> DataFrame:
    """A 1:1 child table: the key columns and every field of a struct.

    A null struct gives nulls in all its fields.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.select(*keys, f"{struct_col}.*")


def explode_child(df: DataFrame, keys: str | Sequence[str], array_col: str) -> DataFrame:
    """A 1:N child table from an array of structs.

    One row per element with the key columns and the element's fields; a
    null or empty array gives exactly one row whose fields are all null, so
    each parent gives ``max(1, size)`` rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.select(*keys, F.inline_outer(array_col))
