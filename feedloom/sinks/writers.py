"""Dataset writers.

A curated dataset has two copies:

* the *recent* snapshot, replaced on every run, holding all four run-date
  stamps (``insert_date``, ``day``, ``month``, ``year``);
* the *archive*, one folder per run date under ``year=/month=/day=``,
  holding only ``insert_date``; a rerun replaces that day's folder only.

:func:`publish` writes the archive first and builds the recent copy from
the archived files, so both copies hold identical values (random encryption
tokens included) and a lost recent copy can be rebuilt from the archive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.operators.stamps import PART_COLUMNS, as_date, stamp_run_date

FORMATS = ("parquet", "csv")
# Spark's CSV writer trims edge spaces by default; ids such as ' 42' must survive.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", **options: str) -> None:
    """Write ``df`` to ``path``; ``options`` pass through (e.g. object-store committer settings).

    Parquet files are compressed with Zstandard unless ``options`` say otherwise:
    it shortens encryption tokens by a quarter, Spark's default not at all.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.options(**{"compression": "zstd", **options}).parquet(path)
    else:
        writer.options(**options, **CSV_OPTIONS).csv(path)


def archive_path(root: str, run_date: str | dt.date) -> str:
    d = as_date(run_date)
    return f"{root.rstrip('/')}/year={d:%Y}/month={d:%m}/day={d:%d}"


def write_archive(df: DataFrame, root: str, run_date: str | dt.date, **options: str) -> str:
    """Replace the run date's archive folder with ``df`` (cleared even when ``df`` is empty)."""
    path = archive_path(root, run_date)
    write_table(df, path, **options)
    return path


def backfill_archive(df: DataFrame, root: str, date_col: str, **options: str) -> None:
    """Archive many run dates in one job, one folder per value of the date column ``date_col``.

    Only the day folders present in ``df`` are replaced (dynamic partition
    overwrite); other days stay as they are.
    """
    d = F.col(date_col)
    parts = df.withColumns(
        {"year": F.date_format(d, "yyyy"), "month": F.date_format(d, "MM"), "day": F.date_format(d, "dd")}
    ).drop(date_col)
    (
        parts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*PART_COLUMNS)
        .parquet(root)
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read an archive root with partition discovery, keeping year, month, day as text."""
    inferred = spark.read.option("basePath", root).parquet(root).schema
    schema = StructType(
        [StructField(f.name, StringType()) if f.name in PART_COLUMNS else f for f in inferred.fields]
    )
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def publish(
    df: DataFrame, recent_path: str, archive_root: str, run_date: str | dt.date, **options: str
) -> DataFrame:
    """Stamp ``df`` with the run date, write archive then recent copy; return the recent copy.

    The returned DataFrame reads the written files, so later steps do not
    recompute (or re-randomise) the input.
    """
    spark = df.sparkSession
    d = as_date(run_date)
    stamped = stamp_run_date(df, d)
    write_archive(stamped.drop(*PART_COLUMNS), archive_root, d, **options)
    return restore_recent(spark, recent_path, archive_root, d, **options)


def restore_recent(
    spark: SparkSession, recent_path: str, archive_root: str, run_date: str | dt.date, **options: str
) -> DataFrame:
    """Write the recent copy anew from the run date's archive; return it as stored."""
    archived = spark.read.parquet(archive_path(archive_root, run_date))
    write_table(stamp_run_date(archived.drop("insert_date"), as_date(run_date)), recent_path, **options)
    return spark.read.parquet(recent_path)


def write_report(df: DataFrame, path: str, order_by: str) -> None:
    """Write a report as one CSV file with a header, rows in the order of ``order_by``, which is left out.

    A report is read as a single ordered file, so one task sorts (spilling to
    disk if need be) and writes it. Its id lists grow with the user table.
    """
    out = df.repartition(1).sortWithinPartitions(order_by).drop(order_by)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
