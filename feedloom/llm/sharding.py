"""Documents dealt into shards of near equal size, with equal texts kept together.

Best-fit decreasing takes groups of equal texts from the largest to the
smallest and puts each into the shard with the least room that still holds
it, found in a balanced tree. The least capacity at which the wanted number
of shards is enough makes their sizes nearly equal.

The placement needs no list of all groups. Groups below a small share of a
shard are first gathered, by hash, into bundles of about that share. So at
most ``2 * shards * GRAIN`` groups and bundles are placed, however many
documents there are.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import documents, id_and_text, numbered, stage

# Bundles in a shard.
GRAIN = 256


class RoomTree:
    """Open shards by the room left in them: a treap, balanced by random priorities."""

    def __init__(self) -> None:
        self.root = None
        self.random = Random(0)

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """Two trees: of what lies below ``key``, and of the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], right = self._split(node[2], key)
            return node, right
        left, node[1] = self._split(node[1], key)
        return left, node

    def _merge(self, left: list | None, right: list | None) -> list | None:
        if left is None or right is None:
            return left or right
        if left[3] > right[3]:
            left[2] = self._merge(left[2], right)
            return left
        right[1] = self._merge(left, right[1])
        return right

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(left, [(room, shard), None, None, self.random.random()]), right)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, shard) with the least room of at least ``need``."""
        left, right = self._split(self.root, (need, -1))
        if right is None:
            self.root = left
            return None
        least = right
        while least[1]:
            least = least[1]
        room, shard = least[0]
        _, right = self._split(right, (room, shard + 1))
        self.root = self._merge(left, right)
        return room, shard


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard, from 0, of each of the descending ``sizes``, none of which exceeds ``capacity``."""
    tree, opened, placed = RoomTree(), 0, []
    for size in sizes:
        room, shard = tree.take_tightest(size) or (capacity, opened)
        opened += shard == opened
        tree.add(room - size, shard)
        placed.append(shard)
    return placed


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """Deal the descending ``sizes`` into ``shards`` of near equal sums.

    What is larger than an equal share of itself and all after it gets a shard
    of its own. For the rest the least sufficient capacity is found by
    bisection, closely enough for the last shard to be as full as the others.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, many = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    share = -(-left // many)
    # A shard is only opened when all others hold more than a share, so this capacity is enough.
    low, high = max(share, rest[0]), share + rest[0]
    best = best_fit_decreasing(rest, high)
    while high - low > share // 20_000:
        middle = (low + high) // 2
        placed = best_fit_decreasing(rest, middle)
        if max(placed) < many:
            best, high = placed, middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + shard for shard in best)]


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards; those with equal texts stay together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the id),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard. A null
    text equals an empty one; repeated rows each get a slot; an empty table
    gives no rows. A text that fills more than a share gets a shard of its own.
    """
    text = F.col("text")
    sized = id_and_text(docs).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),  # texts that only share a hash stay together too, which does no harm
    )
    rows = stage(sized, "document-sizes")
    bundles = shards * GRAIN
    limit = (rows.agg(F.sum("size")).first()[0] or 0) // bundles
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    is_large = F.col("size") > limit
    key = F.when(is_large, F.col("text_hash")).otherwise(F.pmod("text_hash", F.lit(bundles)))
    # Fewer than `bundles` groups can exceed the limit, so at most twice as many rows come to the driver.
    items = groups.groupBy(is_large.alias("large"), key.alias("key")).agg(F.sum("size").alias("size")).collect()
    items = sorted(items, key=lambda r: (-r["size"], r["large"], r["key"]))
    placed = zip(items, even_shards([r["size"] for r in items], shards), strict=True)
    plan = rows.sparkSession.createDataFrame([(r["large"], r["key"], s) for r, s in placed], "large boolean, key long, place int")
    large = F.broadcast(plan.where("large").select(F.col("key").alias("text_hash"), F.col("place").alias("own")))
    bundled = F.broadcast(plan.where("not large").select(F.col("key").alias("bundle"), "place"))
    dealt = (
        rows.join(large, "text_hash", "left")
        .withColumn("bundle", F.pmod("text_hash", F.lit(bundles)))
        .join(bundled, "bundle", "left")
        .withColumn("shard", F.coalesce("own", "place"))
    )
    found = numbered(dealt.select("doc_id", "size", "text_crc32", "shard", "text_hash"), "shard", "text_hash", "doc_id")
    return found.select("doc_id", "size", "text_crc32", "shard", F.col("at").alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    found = shard_documents(documents(spark, folder), 24)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
