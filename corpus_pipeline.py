"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but
the last return the columns of ``docs``. :func:`run` writes each stage's
result and hands it to the next, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.encoding import default_tokenizer
from feedloom.llm.exact_dedup import without_exact_duplicates
from feedloom.llm.frames import documents, stage
from feedloom.llm.language_id import in_known_language, train_language_network
from feedloom.llm.mixing import mix_documents
from feedloom.llm.packing import pack_documents
from feedloom.llm.simhash import without_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and texts that fit none of the labelled languages."""
    return in_known_language(docs, train_language_network(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return without_near_duplicates(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words stand in the target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's token ids in sequences of 2,048."""
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = documents(spark, folder)
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
