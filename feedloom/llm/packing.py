"""Best-fit-decreasing packing of token sequences.

Best-fit decreasing takes pieces from the longest to the shortest and puts
each into the open sequence with the least room that still holds it. Pieces of
one length are interchangeable, so the placement is decided for whole length
classes: a segment tree over the possible remaining capacities finds the
tightest open sequence, and as many pieces of the class as fit go there at
once. The outcome equals best-fit decreasing over all pieces in one list, yet
its input is a histogram with at most ``capacity`` rows and its plan is bounded
by ``capacity`` too, however many documents there are. Spark numbers the pieces
within each length class, and each piece looks up its place by that number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.encoding import default_tokenizer, encoder, tokenizer_json
from feedloom.llm.frames import documents, id_and_text, slices, stage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces of one length are numbered in this many independent parts.
PARTS = 1024


class CapacityTree:
    """A segment tree over remaining capacities: which values have an open sequence."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        at = room + self.leaves
        self.open[at] = int(is_open)
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] | self.open[2 * at + 1]

    def tightest(self, need: int) -> int | None:
        """The least remaining capacity of at least ``need`` that an open sequence has."""
        at = need + self.leaves
        while not self.open[at]:
            while at & 1:  # a right child: nothing further right under this parent
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


def plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``histogram`` (length: number of pieces), by best-fit decreasing.

    Each row (length, first number, pieces in each sequence, first sequence,
    offset) says where consecutively numbered pieces of a length go.
    """
    tree = CapacityTree(capacity)
    runs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
    rows, opened = [], 0

    def leave(room: int, first: int, many: int) -> None:
        if many and room:
            runs.setdefault(room, []).append((first, many))
            tree.set(room, True)

    for length in sorted(histogram, reverse=True):
        number, left = 0, histogram[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first, many = opened, -(-left // (capacity // length))
                opened += many
            else:
                first, many = runs[room].pop()
                if not runs[room]:
                    tree.set(room, False)
            each = room // length
            full = min(many, left // each)
            if full:
                rows.append((length, number, each, first, capacity - room))
                leave(room - each * length, first, full)
                number, left = number + full * each, left - full * each
            if left and full < many:
                rows.append((length, number, left, first + full, capacity - room))
                leave(room - left * length, first + full, 1)
                number, left, full = number + left, 0, full + 1
            leave(room, first + full, many - full)
    return np.array(rows, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those above ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer file. With ``with_ids`` each piece
    carries its ids.
    """
    content = tokenizer_json(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode
        for batch in slices(batches, max_bytes=4 << 20):
            ids, bounds = encode(batch.column("text"))
            rows, pieces = [], []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:], strict=False):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        pieces.append(part)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(pieces).astype(np.int32)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return id_and_text(docs).mapInArrow(cut, PIECES + (", ids array<int>" if with_ids else ""))


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    ``pieces`` must be a stored table, since it is read more than once. Rows
    that agree in every column are interchangeable.
    """
    names = [c for c in pieces.columns if c != "ids"]
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64(*names), F.lit(PARTS)).cast("int"))
    counts = parted.groupBy("length", "_part").agg(F.count("*").alias("_many"))
    by_length = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_many").over(by_length), F.lit(0)).alias("_before"))
    numbered = (
        parted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*names)))
        .join(before, ["length", "_part"])
        .withColumn("_number", F.col("_before") + F.col("_rank") - 1)
    )
    # At most `capacity` rows come to the driver, and the plan made from them is bounded likewise.
    histogram = {r["length"]: r["many"] for r in pieces.groupBy("length").agg(F.count("*").alias("many")).collect()}
    places = plan(histogram, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    keys = (places[:, 0] << 48) + places[:, 1]

    # Only two numbers of a piece go to the Python workers, never its ids.
    @F.arrow_udf("sequence_id long, offset long")
    def look_up(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        row = places[np.searchsorted(keys, (length << 48) + number, side="right") - 1].reshape(-1, 5)
        along = number - row[:, 1]
        found = (row[:, 3] + along // row[:, 2], row[:, 4] + along % row[:, 2] * length)
        return pa.StructArray.from_arrays([*map(pa.array, found)], names=["sequence_id", "offset"])

    return numbered.withColumn("_place", look_up("length", "_number")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` ids.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, with ``with_ids`` the
    ``ids`` themselves, ``sequence_id`` and ``offset``. A null or empty text is a piece with only the end id. Repeated
    documents are packed as often as they occur; further columns are ignored;
    an empty table gives no rows.
    """
    return place(stage(token_pieces(docs, tokenizer, capacity, end_id, with_ids), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go when all documents are packed into 2,048-token sequences."""
    return pack_documents(documents(spark, folder), default_tokenizer("word_bpe_49k.json"))
