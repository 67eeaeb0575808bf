"""Changing parts of a stored table: only the partitions that new rows touch are written again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.session import fresh_dir


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``; without rows if nothing has been stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` as stored in a folder of their own, for writing them over the files they were read from.

    The folder is emptied afterwards, so no second copy of the rows stays
    behind. If the program stops or fails before that, the folder still holds
    all of them.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, "staged")
    rows.write.option("compression", "zstd").parquet(folder)
    yield spark.read.schema(rows.schema).parquet(folder)
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(folder)


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Replace the partitions of the table at ``path`` whose values of ``by`` occur in ``rows``; others stay.

    ``rows`` may be read from the table itself: Spark moves the new partitions
    into place only when all of them are written. A run that is repeated with
    the same rows leaves the same table.
    """
    writer = rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression="zstd")
    writer.partitionBy(*by).parquet(path)
