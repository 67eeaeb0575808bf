"""Language identification with a byte convolutional network.

Bytes fall into a few dozen symbols. Filters two, three and four symbols wide
slide over windows of fixed length; each filter's largest response in a window
feeds a softmax over the languages. The network is trained in numpy on a
bounded sample of labelled texts. A text is read whole, window by window, and
its prediction is the mean over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import documents, id_and_text, slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


def symbol_table() -> np.ndarray:
    """A symbol for each byte: letters without case, bytes of longer characters by their last five bits, space, digits, the rest."""
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        character = chr(byte)
        if byte >= 128:
            table[byte] = 29 + byte % 32
        elif character.isalpha():
            table[byte] = 3 + ord(character.lower()) - ord("a")
        elif character.isspace():
            table[byte] = 1
        elif character.isdigit():
            table[byte] = 2
    return table


SYMBOLS = symbol_table()
MANY = 61


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of symbols, the last one of a text filled up with spaces; and each text's number of windows."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    padded = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist(), strict=True))
    return SYMBOLS[np.frombuffer(padded, np.uint8)].reshape(-1, WINDOW), counts


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (place in the filter, symbol, filter)
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, texts: list[bytes], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
        """Fit to labelled texts by Adam on the cross-entropy; languages count alike, however many texts each has."""
        languages = sorted(set(labels))
        rng = np.random.default_rng(seed)
        shapes = [(w, MANY, FILTERS) for w in WIDTHS] + [(FILTERS * len(WIDTHS), len(languages)), (len(languages),)]
        values = [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        seen, counts = windows(texts)
        answer = np.repeat(np.array([languages.index(x) for x in labels]), counts)
        share = 1 / np.bincount(answer, minlength=len(languages))
        weights = (share / share.mean())[answer]
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(seen)), -(-len(seen) // batch)):
                x, at = seen[rows], np.arange(len(rows))
                peaks, places = [], []
                for table in values[: len(WIDTHS)]:
                    span = WINDOW - len(table) + 1
                    response = sum(table[j][x[:, j : j + span]] for j in range(len(table)))
                    places.append(response.argmax(axis=1))
                    peaks.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
                pooled = np.concatenate(peaks, axis=1)
                error = softmax(pooled @ values[-2] + values[-1])
                error[at, answer[rows]] -= 1
                error *= weights[rows, None] / len(rows)
                back = (error @ values[-2].T).reshape(len(rows), len(WIDTHS), FILTERS)
                slopes = [np.zeros_like(v) for v in values[: len(WIDTHS)]] + [pooled.T @ error, error.sum(axis=0)]
                for k, place in enumerate(places):
                    for j in range(WIDTHS[k]):  # only the place of the largest response learns
                        np.add.at(slopes[k], (j, x[at[:, None], place + j], np.arange(FILTERS)), back[:, k])
                step += 1
                for v, m, s, g in zip(values, first, second, slopes, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return cls(languages, values[: len(WIDTHS)], values[-2], values[-1])

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Each text's probability of each language."""
        two, three, four = self.filters
        # One row for each pair of symbols holds what the pair adds to all filters that it can lie in.
        pairs = np.concatenate([a[i][:, None] + a[i + 1] for a, i in ((two, 0), (three, 0), (four, 0), (four, 2))], axis=2).reshape(MANY * MANY, -1)
        seen, counts = windows(texts)
        found, n = np.empty((len(seen), len(self.languages)), np.float32), FILTERS
        for start in range(0, len(seen), 32):
            x = seen[start : start + 32]
            pair = pairs[x[:, :-1].astype(np.intp) * MANY + x[:, 1:]]
            peaks = [
                pair[:, :, :n].max(axis=1),
                (pair[:, :-1, n : 2 * n] + three[2][x[:, 2:]]).max(axis=1),
                (pair[:, :-2, 2 * n : 3 * n] + pair[:, 2:, 3 * n :]).max(axis=1),
            ]
            found[start : start + 32] = softmax(np.concatenate(peaks, axis=1) @ self.dense + self.bias)
        return np.add.reduceat(found, np.cumsum(counts) - counts) / counts[:, None]


def labelled_sample(docs: DataFrame, learn: Column, per_language: int) -> tuple[list[bytes], list[str]]:
    """Windows of about ``per_language`` texts of each language, four from each text, spread over its length."""
    rows = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # A row per language comes to the driver, where the network has an output for each of them as well.
    counts = {r["lang"]: r["many"] for r in rows.groupBy("lang").agg(F.count("*").alias("many")).collect()}
    if not counts:
        return [], []
    rate = F.element_at(F.create_map(*(F.lit(x) for lang, many in counts.items() for x in (lang, per_language / many))), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    length = F.char_length("text")
    starts = [(F.greatest(length - WINDOW, F.lit(0)) * i / 3).cast("int") + 1 for i in range(4)]
    parts = F.array_distinct(F.array(*(F.substring("text", s, F.lit(WINDOW)) for s in starts)))
    drawn = rows.where(draw < rate).select("lang", F.explode(parts).alias("part"))
    # The limit only matters where one text fills much of the table.
    taken = drawn.limit(8 * per_language * len(counts)).collect()
    taken = [(r["part"].encode()[:WINDOW], r["lang"]) for r in taken if r["part"].strip()]
    return [t for t, _ in taken], [lang for _, lang in taken]


def train_language_network(docs: DataFrame, learn: Column | None = None, per_language: int = 800) -> ByteNetwork | None:
    """Train on rows of ``docs`` that have ``lang`` and meet ``learn``; without any such row there is no network."""
    texts, labels = labelled_sample(docs, F.lit(True) if learn is None else learn, per_language)
    return ByteNetwork.train(texts, labels) if texts else None


def guess(network: ByteNetwork | None, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and probability of each text; ``und`` and 0 for texts without a letter."""
    has_letter = [next(filter(str.isalpha, t), None) is not None for t in texts]
    if network is None or not texts:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    chances = network.predict([t.encode() for t in texts])
    best = chances.argmax(axis=1)
    names = [network.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)]
    return names, np.where(has_letter, chances.max(axis=1), 0.0).astype(float)


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    Texts that are null or have no letter are ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = guess(network, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, network: ByteNetwork | None, least: float = 0.4) -> DataFrame:
    """``docs`` without the rows that have no letter or whose best language scores below ``least``."""

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        keep = []
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])):
            names, scores = guess(network, part.column("text").to_pylist())
            keep += [name != UNKNOWN and score >= least for name, score in zip(names, scores.tolist(), strict=True)]
        return pa.array(keep, pa.bool_())

    return docs.where(known("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out from training."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    network = train_language_network(docs, ~held_out)
    return identify_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
