"""Exact duplicates found with Patricia tries.

Texts are partitioned by normalised length and content hash, so equal texts
meet. Each partition inserts the full byte strings into a compressed radix
trie; the node where a text ends stores the smallest identifier and the number
of texts that ended there. Whether two texts are equal is thus decided byte by
byte, not by a hash.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from contextlib import suppress
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import documents, id_and_text, slices, with_row_key

NODE_BYTES = 400  # rough size of a node beside its label
OWNERS = "length long, hash long, sha256 binary, doc_id long, file long, index long, copies long, text binary"


class Node:
    __slots__ = ("children", "label", "owner", "spill")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.owner: list | None = None  # [smallest identifier, number of texts, tag]
        self.spill = None  # an open file that takes what belongs below this node


def common_prefix(label: bytes, key: bytes, at: int) -> int:
    """How many bytes ``label`` and ``key`` from ``at`` on share."""
    if key.startswith(label, at):
        return len(label)
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == key[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings with their smallest identifier and count, in bounded memory.

    Beyond ``most_bytes`` the largest subtree below the first branching node
    goes to a temporary file of the task, as do later strings that belong
    there. Spilled subtrees are finished one after the other, each as a trie
    of its own. A single string is never divided.
    """

    def __init__(self, most_bytes: int = 256 << 20):
        self.root, self.most_bytes, self.held = Node(b""), most_bytes, 0

    def insert(self, key: bytes, identifier: tuple, many: int = 1, tag: object = None) -> None:
        node, at = self.root, 0
        while True:
            if node.spill:
                pickle.dump((key[at:], identifier, many, tag), node.spill)
                return
            if at == len(key):
                break
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.held += len(key) - at + NODE_BYTES
                node, at = child, len(key)
                continue
            shared = common_prefix(child.label, key, at)
            if shared < len(child.label):  # the new string leaves within the label: split it there
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = upper
                self.held += NODE_BYTES
                child = upper
            node, at = child, at + shared
        if node.owner is None:
            node.owner = [identifier, many, tag]
        else:
            node.owner[0] = min(node.owner[0], identifier)
            node.owner[1] += many
        if self.held > self.most_bytes:
            self._spill()

    def _spill(self) -> None:
        fork = self.root
        while len(fork.children) == 1 and not (only := next(iter(fork.children.values()))).spill:
            fork = only
        sizes = {byte: self._size(child) for byte, child in fork.children.items() if not child.spill}
        if not sizes:
            self.most_bytes *= 2  # one string, or only spilled parts, take the space
            return
        child = fork.children[max(sizes, key=sizes.__getitem__)]
        entries = list(self._ends(child, b""))
        child.spill = tempfile.TemporaryFile()
        child.children, child.owner = {}, None
        for entry in entries:
            pickle.dump(entry, child.spill)
        self.held -= sizes[max(sizes, key=sizes.__getitem__)]

    def _size(self, top: Node) -> int:
        total, left = 0, [top]
        while left:
            node = left.pop()
            total += len(node.label) + NODE_BYTES
            left.extend(node.children.values())
        return total

    def _ends(self, top: Node, prefix: bytes) -> Iterator[tuple]:
        """(rest of the string below ``top``, identifier, count, tag) of each string held in memory."""
        left = [(top, prefix)]
        while left:
            node, path = left.pop()
            if node.owner:
                yield path, *node.owner
            left.extend((child, path + child.label) for child in node.children.values())

    def owners(self) -> Iterator[tuple[bytes, tuple, int, object]]:
        """(string, smallest identifier, count, tag) of each distinct string."""
        left = [(self.root, b"")]
        while left:
            node, path = left.pop()
            if node.spill:
                node.spill.seek(0)
                below = PatriciaTrie(self.most_bytes)
                with node.spill as file, suppress(EOFError):
                    while True:
                        below.insert(*pickle.load(file))
                for rest, *owner in below.owners():
                    yield path + rest, *owner
                continue
            if node.owner:
                yield path, *node.owner
            left.extend((child, path + child.label) for child in node.children.values())


def normalise(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def texts_with_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the two parts of the row key."""
    return id_and_text(with_row_key(docs), "__row.file", "__row.index")


def signatures(docs: DataFrame) -> DataFrame:
    """Each row's id and key, with the length and SHA-256 of its normalised text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [normalise(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            own = pa.array([len(t) for t in texts], pa.int64()), pa.array([sha256(t).digest() for t in texts], pa.binary())
            columns = [*(batch.column(c) for c in ("doc_id", "file", "index")), *own]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file", "index", "length", "sha256"])

    return texts_with_keys(docs).mapInArrow(sign, "doc_id long, file long, index long, length long, sha256 binary")


def text_owners(docs: DataFrame, memory: int = 256 << 20) -> DataFrame:
    """For each distinct normalised text: its owner (the row with the smallest ``doc_id``) and the number of copies.

    Copies within a few megabytes of input are merged before the shuffle, so
    a text that fills a third of the table arrives as a few rows. ``memory``
    bounds the trie of a task.
    """
    names = [c.split()[0] for c in OWNERS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]

    def owners(trie: PatriciaTrie, with_text: bool) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], names=names)

        held, rows, texts = 0, [], []
        for text, (no_id, doc_id, file, index), copies, digest in trie.owners():
            digest = digest or sha256(text).digest()
            rows.append((len(text), int.from_bytes(digest[:8], "little", signed=True), digest, None if no_id else doc_id, file, index, copies))
            texts.append(text if with_text else None)
            held += len(text)
            if held > 8 << 20:
                yield batch()
                held, rows, texts = 0, [], []
        if rows:
            yield batch()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            trie = PatriciaTrie(memory)
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for text, doc_id, file, index in zip(texts, *(batch.column(c).to_pylist() for c in ("doc_id", "file", "index")), strict=True):
                trie.insert(normalise(text), (doc_id is None, doc_id or 0, file, index))
            yield from owners(trie, with_text=True)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(memory)
        for batch in batches:
            for text, digest, doc_id, file, index, copies in zip(*(batch.column(c).to_pylist() for c in ("text", "sha256", "doc_id", "file", "index", "copies")), strict=True):
                trie.insert(text, (doc_id is None, doc_id or 0, file, index), copies, digest)
        yield from owners(trie, with_text=False)

    merged = texts_with_keys(docs).mapInArrow(combine, OWNERS)
    return merged.repartition("length", "hash").mapInArrow(settle, OWNERS).drop("text")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """A row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after replacing each run of ASCII
    white space by one space; null counts as empty. Of equal texts exactly one
    row is kept: the one with the smallest ``doc_id``; rows without an id come
    last, and of repeated rows one is kept. ``text_sha256`` is the digest of
    the normalised text. Other columns are ignored.
    """
    docs = with_row_key(docs)
    owners = text_owners(docs).select(
        "length", "sha256", F.col("doc_id").alias("keep_id"), F.struct("file", "index").alias("owner"), F.col("copies").alias("group_size")
    )
    return (
        signatures(docs)
        .join(owners, ["length", "sha256"])
        .select(
            "doc_id", "keep_id", "group_size", (F.struct("file", "index") == F.col("owner")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
        )
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns intact."""
    docs = with_row_key(docs)
    owners = text_owners(docs).select(F.struct("file", "index").alias("__row"))
    return docs.join(owners, "__row", "left_semi").drop("__row")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_duplicates(documents(spark, folder))
