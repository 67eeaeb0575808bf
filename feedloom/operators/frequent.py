"""A join that spreads frequent keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_rows(rows: DataFrame, labels: DataFrame, key: str, total: int, parts: int = 200) -> DataFrame:
    """Inner join of ``labels`` to ``rows`` on ``key``, whatever the share of the rows that one key holds.

    ``labels`` has one row per key and tells in ``many`` how many of the
    ``total`` rows have it. A key with more than one of ``parts`` equal shares
    is frequent: its label is repeated once per share, and its rows are dealt
    among the repeats by a hash of their columns. Fewer than ``parts`` keys can
    be frequent, so their list is broadcast. A null key matches nothing.
    """
    share = max(total // parts, 1)
    sized = labels.withColumn("__copies", F.greatest(F.ceil(F.col("many") / share), F.lit(1))).drop("many")
    frequent = F.broadcast(sized.where("__copies > 1").select(key, "__copies"))
    deal = F.pmod(F.xxhash64(*(rows[c] for c in rows.columns)), F.coalesce("__copies", F.lit(1)))
    dealt = rows.join(frequent, key, "left").withColumn("__deal", deal).drop("__copies")
    repeated = sized.withColumn("__deal", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1))).drop("__copies")
    return dealt.join(repeated, [key, "__deal"]).drop("__deal")
