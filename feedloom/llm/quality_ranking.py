"""Document quality by Bradley-Terry pairwise ranking.

A document's strength is a weighted sum of its text's features. The weights
are learned from preference pairs, a better document and a worse one, by
logistic loss on the difference of their features. Strengths are only an
order; a quantile of the labelled documents' strengths sets the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import documents, id_and_text, slices, stage
from feedloom.operators.positional import POS, with_position
from feedloom.sources.tables import read_table

THRESHOLD = 0.7


def byte_groups() -> np.ndarray:
    """For each byte, the group it is counted in: a row per group."""
    groups = [b"#$%&*<>", b"|", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b"\n"]
    return np.array([np.isin(np.arange(256), list(g)) for g in groups], float)


GROUPS = byte_groups()


def text_features(text: bytes) -> np.ndarray:
    """Logarithmic length, shares of kinds of characters, and how much words and lines repeat; zeros for a text without a word."""
    words = text.split()
    if not words:
        return np.zeros(len(GROUPS) + 6)
    counts = np.zeros(256)
    for start in range(0, len(text), 1 << 16):
        counts += np.bincount(np.frombuffer(text[start : start + (1 << 16)], np.uint8), minlength=256)
    n, lines = len(words), [line for line in text.split(b"\n") if line.strip()]
    again = sum(map(bytes.__eq__, words, words[1:]))
    own = [1.0, np.log1p(n), np.log(sum(map(len, words)) / n), np.log(len(set(words)) / n) / np.log(n + 1), again / n, 1 - len(set(lines)) / len(lines)]
    return np.concatenate([own, np.sqrt(GROUPS @ counts / len(text))])


def feature_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of each whole text; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([text_features(t) for t in batch.column("text").cast(pa.binary()).to_pylist()])
            flat = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel().astype(np.float32)), found.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), flat], names=["doc_id", "features"])

    return id_and_text(docs).mapInArrow(measure, "doc_id long, features array<float>")


@dataclass
class Ranking:
    weights: np.ndarray
    threshold: float = 0.0

    def strength(self, features: Column) -> Column:
        return sum((features[i] * float(w) for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self, features: Column) -> Column:
        """Strength as a number from 0 to 1 that is 0.7 at the threshold; 0 for texts without a word, which have no features."""
        at_threshold = float(np.log(THRESHOLD / (1 - THRESHOLD)))
        return F.when(features[0] > 0, 1 / (1 + F.exp(-(self.strength(features) - self.threshold + at_threshold)))).otherwise(0.0)


def preference_pairs(labelled: DataFrame, better: int, worse: int, at_least: int = 50_000) -> DataFrame:
    """The difference ``apart`` of the features of a better and a worse document, for pairs in which every document occurs.

    ``better`` and ``worse`` are the numbers of such documents. Those of the
    larger side meet one of the smaller side each, or several if that gives
    fewer than ``at_least`` pairs. Who meets whom follows a hash of the ids.
    """
    order = [F.xxhash64("doc_id"), "doc_id", "features"]
    good, bad = (with_position(labelled.where(F.col("better") == side).select("doc_id", "features"), order) for side in (True, False))
    many, few = (good, bad) if better >= worse else (bad, good)
    partners = -(-at_least // max(better, worse))
    turns = many.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(partners - 1))))
    turns = turns.select(F.col("features").alias("own"), (F.pmod(F.col(POS) + F.col("turn"), F.lit(min(better, worse))) + 1).alias(POS))
    sides = ("own", "features") if better >= worse else ("features", "own")
    return turns.join(few, POS).select(F.zip_with(*sides, lambda a, b: a - b).alias("apart"))


def fit_weights(pairs: DataFrame, spread: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Least logistic loss over all ``pairs``, by Newton's method; each task sums up its own pairs."""
    scale, size = np.where(spread > 0, spread, 1), len(spread)
    weights = np.zeros(size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            apart = batch.column("apart").flatten().to_numpy().reshape(-1, size) / scale
            chance = 1 / (1 + np.exp(-np.clip(apart @ weights, -30, 30)))
            bend = (apart * (chance * (1 - chance))[:, None]).T @ apart
            total += np.concatenate([[len(apart)], apart.T @ (1 - chance), bend.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["sums"])

    for _ in range(12):
        total = np.sum([row.sums for row in pairs.mapInArrow(sums, "sums array<double>").collect()], axis=0)
        slope, bend = total[1 : size + 1] / total[0], total[size + 1 :].reshape(size, size) / total[0]
        change = np.linalg.solve(bend + penalty * np.eye(size), slope - penalty * weights)
        weights = weights + change
        if np.abs(change).max() < 1e-7:
            break
    return weights / scale


def quantile(values: DataFrame, column: str, share: float, rows: int) -> float:
    """The exact quantile of a column without nulls, between two rows in proportion; ``doc_id`` parts equal values among tasks."""
    at = share * (rows - 1)
    near = with_position(values.select(column, "doc_id"), [column, "doc_id"]).where(F.col(POS).isin(int(at) + 1, int(at) + 2)).orderBy(POS).collect()
    return float(near[0][column] + (at - int(at)) * (near[-1][column] - near[0][column]))


def learn_ranking(features: DataFrame, labels: DataFrame) -> Ranking | None:
    """Learn from all labelled documents (``doc_id``, ``quality``).

    The threshold is the quantile of their strengths that has as many of them
    below it as are not better. Returns None unless both labels occur.
    """
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("better"))
    labelled = stage(features.join(known, "doc_id"), "labelled-features")
    width = len(GROUPS) + 6
    spreads = [F.stddev_pop(F.col("features")[i]) for i in range(width)]
    total, better, *spread = labelled.agg(F.count("*"), F.count_if("better"), *spreads).first()
    if better in (0, total):
        return None
    pairs = stage(preference_pairs(labelled, better, total - better), "preference-pairs")
    ranking = Ranking(fit_weights(pairs, np.array(spread)))
    strengths = labelled.select("doc_id", ranking.strength(F.col("features")).alias("strength"))
    ranking.threshold = quantile(strengths, "strength", (total - better) / total, total)
    return ranking


def rank_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.7 on) of each whole text.

    ``labels`` has ``doc_id`` and ``quality`` (1: better). Without both
    kinds of labels every score is 0.5; otherwise a text without a word has 0.
    """
    features = stage(feature_table(docs), "quality-features")
    ranking = learn_ranking(features, labels)
    score = F.lit(0.5) if ranking is None else ranking.score(F.col("features"))
    return features.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document; a quarter of the documents is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    ranked = rank_quality(documents(spark, folder), read_table(spark, folder, "labels").where(~held_out))
    return ranked.select("doc_id", held_out.alias("held_out"), "score", "predicted")
