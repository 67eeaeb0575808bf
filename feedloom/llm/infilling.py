"""Fill-in-the-middle examples: documents cut in three, with the middle moved to the end.

Texts are cut between units, a unit being a word with the white space before
it, or white space at the end of a text. The bytes of many texts together are
given classes (see :func:`byte_classes`) and stored in a wavelet matrix. Its
rank queries count the unit ends and the characters before any place, so a
bisection on those counts finds each text's cuts, all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import documents, id_and_text, slices

MARKS = ("<P>", "<S>", "<M>")

# A byte's class is the sum of what it is.
ENDS_UNIT, IS_SPACE, CONTINUES_CHARACTER = 1, 2, 4


class WaveletMatrix:
    """Counts each of eight classes before any place of a sequence.

    Every level holds one bit of the classes, the highest first, and sorts the
    sequence by it for the next level: zeros before ones, each in order.
    """

    LEVELS = 3

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for shift in range(self.LEVELS - 1, -1, -1):
            ones = (classes >> shift & 1).astype(bool)
            bits = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            counts = np.bitwise_count(bits)
            self.levels.append((bits, np.cumsum(counts, dtype=np.int64) - counts, len(ones) - int(np.count_nonzero(ones))))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, wanted: int, at: np.ndarray) -> np.ndarray:
        """How often the class ``wanted`` stands before each of the places ``at``."""
        first = np.zeros(1, np.int64)
        for level, (bits, before, zeros) in enumerate(self.levels):
            def ones(i: np.ndarray, bits: np.ndarray = bits, before: np.ndarray = before) -> np.ndarray:
                mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
                return before[i >> 6] + np.bitwise_count(bits[i >> 6] & mask)

            if wanted >> self.LEVELS - 1 - level & 1:
                first, at = zeros + ones(first), zeros + ones(at)
            else:
                first, at = first - ones(first), at - ones(at)
        return at - first

    def rank_any(self, wanted: int, at: np.ndarray) -> np.ndarray:
        """How many classes that have the property ``wanted`` stand before each of the places ``at``."""
        return sum(self.rank(c, at) for c in range(1 << self.LEVELS) if c & wanted)


def byte_classes(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of each UTF-8 byte of texts that lie between ``bounds``."""
    space = (content == 0x20) | (content >= 0x09) & (content <= 0x0D)
    last = np.zeros(len(content), bool)
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    ends = last | ~space & np.append(space[1:], True)
    return (ends * ENDS_UNIT + space * IS_SPACE + (content & 0xC0 == 0x80) * CONTINUES_CHARACTER).astype(np.uint8)


def find_cuts(matrix: WaveletMatrix, starts: np.ndarray, ends: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The least place in each text with ``units`` unit ends before it, by bisection on their rank."""
    wanted = matrix.rank_any(ENDS_UNIT, starts) + units
    low, high = starts.copy(), ends.copy()
    while (low < high).any():
        middle = (low + high) // 2
        enough = matrix.rank_any(ENDS_UNIT, middle) >= wanted
        low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
    return high


def rearrange(docs: DataFrame) -> DataFrame:
    """Cut each ``text`` at two of its units and put it together in its ``form``.

    ``docs`` has ``doc_id``, ``text``, ``form`` and two long numbers, ``draw1``
    and ``draw2``, whose remainders by the number of units plus one are the cuts.
    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = (mark.encode() for mark in MARKS)
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], "<i8")[texts.offset : texts.offset + len(texts) + 1]
            whole = memoryview(texts.buffers()[2] or b"")[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            matrix = WaveletMatrix(byte_classes(np.frombuffer(whole, np.uint8), bounds))
            starts, ends = bounds[:-1], bounds[1:]
            n = matrix.rank_any(ENDS_UNIT, ends) - matrix.rank_any(ENDS_UNIT, starts)
            draws = np.sort([batch.column(c).to_numpy() % (n + 1) for c in ("draw1", "draw2")], axis=0)
            places = np.array([starts, *(find_cuts(matrix, starts, ends, d) for d in draws), ends])
            # Characters are bytes that continue none.
            chars = np.diff(places - matrix.rank_any(CONTINUES_CHARACTER, places.ravel()).reshape(places.shape), axis=0)
            forms, outputs = batch.column("form").to_pylist(), []
            for form, (a, b, c, d) in zip(forms, places.T.tolist(), strict=True):
                prefix, middle, suffix = whole[a:b], whole[b:c], whole[c:d]
                parts = {"plain": (whole[a:d],), "psm": (p, prefix, s, suffix, m, middle), "spm": (s, suffix, p, prefix, m, middle)}
                outputs.append(b"".join(parts[form]))
            plain = np.array([f == "plain" for f in forms])
            columns = [
                batch.column("doc_id"), pa.array(n), batch.column("form"), pa.array(chars[0], mask=plain),
                pa.array(chars[1], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text", "form", "draw1", "draw2").mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Turn about ``percent`` of the documents into fill-in-the-middle examples.

    Of these, ``suffix_first_percent`` start with the suffix (form ``spm``),
    the others with the prefix (``psm``). What happens to a document depends
    on ``seed`` and its id alone. Empty texts and texts that contain one of
    the marks stay ``plain``. A null text is empty, and a null id draws like
    an empty one. Returns the columns of :func:`rearrange`, a row for each row.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = {f"draw{i + 1}": F.conv(F.substring("key", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)}
    marked = F.col("text").contains(MARKS[0]) | F.col("text").contains(MARKS[1]) | F.col("text").contains(MARKS[2])
    plain = (F.col("text") == "") | marked | (F.col("draw3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    return rearrange(id_and_text(docs).withColumn("key", key).withColumns(draws).withColumn("form", form))


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(MARKS), -1)
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's example and of the text restored from it."""
    found = fill_in_middle(documents(spark, folder))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
