"""Stored JSON documents: whole files with one value each, often spread over many lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.sources.feeds import STRICT_JSON


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per object of the JSON documents under ``path``, read with a declared schema.

    A document is a file that holds an array of objects, or one object. Names
    of folders such as ``fetch_day=2024-01-31`` become columns. ``document``
    is the file's path. A file that is no valid JSON, or holds a value that
    does not fit the schema, doesn't stop the others: its rows are marked
    ``broken``, and there is at least one. Fields that the schema doesn't name
    are dropped. One task reads a file, as one value cannot be split.
    """
    marked = StructType([*schema.fields, StructField("__broken", StringType())])
    options = {**STRICT_JSON, "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__broken"}
    rows = spark.read.schema(marked).options(**options).json(path)
    return rows.select(
        *[c for c in rows.columns if c != "__broken"], F.col("_metadata.file_path").alias("document"), F.col("__broken").isNotNull().alias("broken")
    )
