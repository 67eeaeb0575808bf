"""Near duplicates by SimHash fingerprints, searched with BK-trees.

A fingerprint's bit is set where it is set in over half of the hashes of the
text's word shingles, so similar texts differ in few bits. To link all
fingerprints within ``radius`` bits, the 64 bits are cut into ``radius + 2``
blocks: two such fingerprints agree in at least two of the blocks. For each
pair of blocks, fingerprints that agree in both meet in a *bucket*, whose
BK-tree (children keyed by their Hamming distance to the parent) is searched
along the edges within the radius. A bucket beyond ``shard_size`` is cut into
shard trees, and each of its fingerprints is sent to every one of them, so no
task holds more than one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import documents, id_and_text, slices, stage, with_row_key
from feedloom.operators.frequent import label_rows
from feedloom.operators.graph import connected_components

SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text: A-Z in lower case, words between ASCII white space.

    A text with fewer than ``shingle`` words is one shingle; without a word
    the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(part, SEED) for part in parts], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


class BKTree:
    """Fingerprints as a tree whose edges carry the Hamming distance between child and parent."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, dict[int, int]]] = []

    def add(self, value: int) -> None:
        at = 0
        while at < len(self.nodes):
            other, children = self.nodes[at]
            distance = (value ^ other).bit_count()
            if distance == 0:
                return
            at = children.setdefault(distance, len(self.nodes))
        self.nodes.append((value, {}))

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All fingerprints at most ``radius`` bits from ``value``."""
        left = [0] if self.nodes else []
        while left:
            other, children = self.nodes[left.pop()]
            distance = (value ^ other).bit_count()
            if distance <= radius:
                yield other
            left.extend(children[d] for d in range(distance - radius, distance + radius + 1) if d in children)


class Bucket:
    """Links within one shard of a bucket: enough of them to keep its components whole."""

    def __init__(self, radius: int):
        self.radius, self.tree, self.leader = radius, BKTree(), {}

    def _lead(self, value: int) -> int:
        top = value
        while (above := self.leader.setdefault(top, top)) != top:
            top = above
        self.leader[value] = top
        return top

    def take(self, value: int, is_member: bool) -> Iterator[tuple[int, int]]:
        for other in self.tree.within(value, self.radius):
            a, b = self._lead(value), self._lead(other)
            if a != b:
                self.leader[a] = b
                yield value, other
        if is_member:
            self.tree.add(value)


def fingerprint_links(prints: DataFrame, radius: int = 2, shard_size: int = 4096) -> DataFrame:
    """Pairs (``src``, ``dst``) of distinct ``fingerprint`` values at most ``radius`` bits apart.

    Of the pairs inside a bucket only those that join two groups are returned:
    the components of the result are those of all pairs.
    """
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    value = F.col("fingerprint")
    block = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:], strict=False)]
    keys = F.array(*(F.struct(F.lit(n).alias("pair"), block[i].alias("a"), block[j].alias("b")) for n, (i, j) in enumerate(combinations(range(blocks), 2))))
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    key = ["pair", "a", "b"]
    large = keyed.groupBy(key).agg(F.ceil(F.count("*") / shard_size).cast("int").alias("shards")).where("shards > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("shards")).cast("int")
    dealt = (
        keyed.join(large, key, "left")
        .withColumn("shards", F.coalesce("shards", F.lit(1)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select(*key, "shard", (F.col("shard") == own).alias("member"), "fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bucket = None, None
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("pair", "a", "b", "shard")]
            starts = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))
            ends = np.append(starts[1:], batch.num_rows)
            values, members = batch.column("fingerprint").to_numpy().view(np.uint64), batch.column("member").to_numpy(zero_copy_only=False)
            # A bucket of one has no links, unless it continues in a neighbouring batch.
            several = (ends - starts > 1) | (starts == 0) | (ends == batch.num_rows)
            links = []
            for start, end in zip(starts[several].tolist(), ends[several].tolist(), strict=True):
                key = tuple(int(c[start]) for c in columns)
                if key != current:
                    current, bucket = key, Bucket(radius)
                for value, member in zip(values[start:end].tolist(), members[start:end].tolist(), strict=True):
                    links.extend(bucket.take(value, member))
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

    # Members come first, so that a shard's tree is whole before the other shards' fingerprints search it.
    together = dealt.repartition(*key, "shard").sortWithinPartitions(*key, "shard", F.desc("member"))
    return together.mapInArrow(search, "src long, dst long")


def near_duplicate_rows(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Each row's ``file``, ``index``, ``doc_id``, ``fingerprint`` (signed) and ``component_id``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t, shingle) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [*(batch.column(c) for c in ("doc_id", "file", "index")), pa.array(np.array(found, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file", "index", "fingerprint"])

    texts = id_and_text(with_row_key(docs), "__row.file", "__row.index")
    signed = stage(texts.mapInArrow(sign, "doc_id long, file long, index long, fingerprint long"), "fingerprints")
    prints = stage(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")), "distinct-fingerprints")
    links = stage(fingerprint_links(prints, radius), "fingerprint-links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("v"))
    groups = connected_components(linked, links).withColumnRenamed("v", "fingerprint")
    labelled = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    labelled = stage(labelled, "fingerprint-components")
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("many"))
    found = label_rows(labelled, least, "component", labelled.count())
    found = found.select("fingerprint", "component", "component_id", F.col("rows").alias("many"))
    return label_rows(signed, found, "fingerprint", signed.count())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """A row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links
    (null where no document of the component has an id). A null text counts
    as empty; texts without a word share fingerprint zero. Other columns are
    ignored.
    """
    return near_duplicate_rows(docs, shingle, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, the one with the smallest ``doc_id``."""
    docs = with_row_key(docs)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "file", "index")
    first = near_duplicate_rows(docs, shingle, radius).groupBy("component").agg(F.min(order).alias("first"))
    return docs.join(first.select(F.struct("first.file", "first.index").alias("__row")), "__row", "left_semi").drop("__row")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    return near_duplicates(documents(spark, folder))
