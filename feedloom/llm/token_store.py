"""Binary token shards with a minimal perfect hash index.

A store is a folder of shard files in ascending document order. A shard is

* a header of eight little-endian signed 64-bit numbers: magic, partition and
  number within it (which order the shards), documents, ids, bytes of an id,
  64-bit words of the index, index levels;
* the directory: each document's key, whether it has one, and where its ids
  start, the last entry being their total;
* the index over the distinct keys: level sizes, bit words, ranks, and for
  each slot the first document with the key and a 32-bit fingerprint;
* the raw ids in document order, two bytes each where the vocabulary allows,
  and a closing line feed.

A look-up hashes the key, tests about two bits, and reads one slot; the
fingerprint turns away keys that are not in the shard.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.encoding import default_tokenizer, encoder, tokenizer_json
from feedloom.llm.frames import documents, id_and_text, slices, stage
from feedloom.session import fresh_dir

MAGIC = int.from_bytes(b"TOKSHARD", "little")
HEADER = 8
NO_ID = -(2**63)  # where documents without an id are ranked


def scramble(keys: np.ndarray, seed: int) -> np.ndarray:
    """Mix unsigned 64-bit keys with ``seed`` (the splitmix64 finaliser); distinct keys stay distinct."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps, in about three bits a key.

    Each level gives every remaining key one bit position; keys alone in theirs
    are settled there, the others move on to the next level. A key's number is
    the rank of its bit.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray, ranks: np.ndarray):
        self.sizes, self.words, self.ranks = sizes, words, ranks

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels, left = [], [], keys
        while len(left):
            size = 64 * -(-3 * len(left) // 128)
            at = scramble(left, len(sizes)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        bits = np.concatenate([*levels, np.zeros(0, bool)])
        words = np.packbits(bits, bitorder="little").view("<u8")
        counts = np.bitwise_count(words).astype(np.uint32)
        return cls(np.array(sizes, np.int64), words, (np.cumsum(counts) - counts).astype(np.uint32))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for most keys that were not built in, any number for the rest."""
        found, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + (scramble(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.ranks[at >> 6] + below)[hit]
            left, base = left[~hit], base + int(size)
        return found


class Shard:
    """A shard file in memory."""

    def __init__(self, content: bytes):
        magic, self.partition, self.part, docs, ids, width, words, levels = np.frombuffer(content, "<i8", HEADER).tolist()
        if magic != MAGIC:
            raise ValueError("this is not a token shard")
        at = 8 * HEADER

        def take(kind: str, many: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, many, at)
            at += found.nbytes
            return found

        self.keys, self.starts = take("<i8", docs), take("<i8", docs + 1)
        self.hash = PerfectHash(take("<i8", levels), take("<u8", words), take("<u4", words))
        self.has_key = take("u1", docs).astype(bool)
        slots = int(np.bitwise_count(self.hash.words).sum())
        self.firsts, self.prints = take("<u4", slots), take("<u4", slots)
        self.ids = take(f"<u{width}", ids)

    @staticmethod
    def pack(partition: int, part: int, doc_ids: list[int | None], ids: list[np.ndarray], width: int) -> bytes:
        """The bytes of a shard, but for the closing line feed; ``doc_ids`` ascend, those without one first."""
        has_key = np.array([d is not None for d in doc_ids], np.uint8)
        keys = np.array([d or 0 for d in doc_ids], "<i8")
        starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("<i8")
        bare = int(len(has_key) - has_key.sum())
        distinct, first = np.unique(keys[bare:], return_index=True)
        distinct = distinct.astype(np.int64).view(np.uint64)
        index = PerfectHash.build(distinct)
        order = np.argsort(index.numbers(distinct))
        header = np.array([MAGIC, partition, part, len(keys), starts[-1], width, len(index.words), len(index.sizes)], "<i8")
        arrays = [
            header, keys, starts, index.sizes.astype("<i8"), index.words, index.ranks, has_key,
            (first + bare)[order].astype("<u4"), (scramble(distinct, 99) >> np.uint64(32))[order].astype("<u4"),
            np.concatenate(ids).astype(f"<u{width}"),
        ]
        return b"".join(a.tobytes() for a in arrays)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first document with each key, by the index; -1 where the shard has none."""
        keys = keys.astype(np.int64).view(np.uint64)
        slot = self.hash.numbers(keys)
        known = slot >= 0
        known[known] = self.prints[slot[known]] == (scramble(keys[known], 99) >> np.uint64(32)).astype(np.uint32)
        found = np.full(len(keys), -1, np.int64)
        found[known] = self.firsts[slot[known]]
        return found

    def documents_of(self, keys: np.ndarray) -> np.ndarray:
        """All documents with the given distinct keys; repeats of a key lie side by side."""
        first = self.find(keys)
        first = first[first >= 0]
        first = first[np.isin(self.keys[first], keys)]
        runs = np.concatenate([[0], np.cumsum((self.keys[1:] != self.keys[:-1]) | (self.has_key[1:] != self.has_key[:-1]))])
        many = np.bincount(runs)[runs[first]] if len(first) else first
        return np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_ids: int = 1 << 23) -> None:
    """Encode whole texts, close each with ``end_id``, and write them to ``path`` in ascending id order.

    A shard holds about ``shard_ids`` ids, or one longer document. Documents
    without an id come first. ``path`` must not exist.
    """
    content = tokenizer_json(tokenizer)
    width = 2 if largest_id(content) < 1 << 16 else 4

    # The ids that bound ranges of about equally many documents. They come from the ids alone, so that texts are read and
    # encoded once, where they lie, and only their token ids, which are smaller, move and are sorted.
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    shares = [i / ranges for i in range(1, ranges)]
    bounding = np.array((docs.agg(F.percentile_approx(key, shares)).first()[0] if shares else None) or [], np.int64)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode
        for batch in slices(batches):
            ids, bounds = encode(batch.column("text"))
            closed = np.insert(ids, bounds[1:], end_id).astype(f"<u{width}")
            ends = (bounds + np.arange(len(bounds))) * width
            values = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends.astype("<i8")), pa.py_buffer(closed)])
            keys = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            # An id that bounds several ranges, since many rows share it, is dealt among them.
            low, high = (np.searchsorted(bounding, keys, side) for side in ("left", "right"))
            place = low + np.arange(len(keys)) % (high - low + 1)
            columns = [pa.array(place, pa.int32()), batch.column("doc_id"), values.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["range", "doc_id", "ids"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        part, held, keys, own = 0, 0, [], []

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([Shard.pack(partition, part, keys, own, width)], pa.binary())], names=["value"])

        for batch in slices(batches, "ids"):
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                ids = np.frombuffer(value, f"<u{width}")
                if held and held + len(ids) > shard_ids:
                    yield shard()
                    part, held, keys, own = part + 1, 0, [], []
                keys.append(doc_id)
                own.append(ids)
                held += len(ids)
        if keys:
            yield shard()

    found = id_and_text(docs).mapInArrow(encoded, "range int, doc_id long, ids binary")
    ordered = found.repartitionById(ranges, "range").sortWithinPartitions("doc_id")
    # The text writer ends each value with a line feed, which closes a shard.
    files = ordered.select("doc_id", "ids").mapInArrow(shards, "value binary")
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def largest_id(tokenizer_content: str) -> int:
    content = json.loads(tokenizer_content)
    return max([*content["model"]["vocab"].values(), *(t["id"] for t in content.get("added_tokens", []))])


def read_token_store(spark: SparkSession, path: str, keys: list[int] | None = None, with_ids: bool = False) -> DataFrame:
    """Rows of a store by keyed access: of all documents, or of those in ``keys``.

    Columns: ``partition`` and ``part`` (which order the shards), ``position``
    in the shard, ``doc_id``, ``shard_start`` (ids of the shard before the
    document), ``n_tokens``, ``ids_crc32`` and, on request, ``ids``.
    """
    wanted = None if keys is None else np.unique(np.array(keys, np.int64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard = Shard(content.as_buffer())
                bare = np.flatnonzero(~shard.has_key)
                of = shard.documents_of(np.unique(shard.keys[len(bare) :]) if wanted is None else wanted)
                at = np.sort(of if wanted is not None else np.concatenate([bare, of]))
                ids = memoryview(shard.ids.astype("<u4")).cast("B")
                spans = list(zip(shard.starts[at].tolist(), shard.starts[at + 1].tolist(), strict=True))
                columns = [
                    pa.array(np.full(len(at), shard.partition)), pa.array(np.full(len(at), shard.part)), pa.array(at),
                    pa.array(shard.keys[at], mask=~shard.has_key[at]), pa.array(shard.starts[at]),
                    pa.array(shard.starts[at + 1] - shard.starts[at]), pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in spans], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array([shard.ids[a:b].astype(np.int32) for a, b in spans], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "partition long, part long, position long, doc_id long, shard_start long, n_tokens long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    names = [c.split()[0] for c in schema.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(rows, schema)


def token_offsets(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of a store's rows.

    Only the totals of the shards, a row each, are summed up in order.
    """
    rows = stage(rows, "token-directory")
    totals = rows.groupBy("partition", "part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("partition", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    start = (F.col("base") + F.col("shard_start")).alias("start")
    return rows.join(bases, ["partition", "part"]).select("doc_id", start, "n_tokens", "ids_crc32")


def stored_token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store and return where each one lies, as read back from its files."""
    path = fresh_dir(spark, "token-store")
    write_token_store(documents(spark, folder), path, default_tokenizer("byte_bpe_50k.json"))
    return token_offsets(read_token_store(spark, path))
