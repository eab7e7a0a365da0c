"""Typed scans of the raw Parquet tables.

Each table is one Parquet file or folder named after it under a tables
directory.  Reads always pass the declared schema, so a scan never infers
types and column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidebook.sources import schemas


def table_path(base: str, name: str) -> str:
    """Where a table's Parquet data lives under a tables directory."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table read with its declared schema."""
    return spark.read.schema(schemas.ALL[name]).parquet(table_path(base, name))


class Tables:
    """Lazy bundle of the tables under one directory.

    ``t.boats`` reads ``boats.parquet`` on first use; nothing is scanned
    until a job runs.  ``replace`` returns a bundle where some tables are
    swapped for DataFrames returned by a change job.
    """

    def __init__(self, spark: SparkSession, base: str | None, overrides: dict | None = None):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL:
            raise AttributeError(name)
        if name not in self._cache:
            if self.base is None:
                raise AttributeError(f"table {name} is not in this bundle")
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Tables":
        merged = {k: v for k, v in self._cache.items()}
        merged.update(tables)
        return Tables(self.spark, self.base, merged)


def load(spark: SparkSession, base: str) -> Tables:
    """A lazy bundle of every table under ``base``."""
    return Tables(spark, base)


CORRUPT = "_corrupt_record"


def read_log(spark: SparkSession, path: str, name: str, fmt: str = "json") -> DataFrame:
    """A command log or form-post log stored as JSON lines or CSV.

    Fields are read with the log's declared schema; a line that does not
    fit is kept with its raw text in ``_corrupt_record`` (and nulls
    elsewhere) instead of failing the job or vanishing, so it can be
    reported as rejected.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType(schemas.ALL[name].fields + [StructField(CORRUPT, StringType(), True)])
    reader = (spark.read.schema(schema).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT))
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        # Quotes inside a quoted field are doubled (RFC 4180), as JSON bodies need.
        return (reader.option("header", "true").option("multiLine", "true")
                .option("escape", '"').csv(path))
    raise ValueError(f"unsupported log format: {fmt}")


def read_announcement_files(spark: SparkSession, path: str) -> DataFrame:
    """Announcements stored as text files, one announcement per file.

    Each file is read whole (``wholetext``), so multi-line texts stay one
    row; ``doc_id`` is a 64-bit hash of the file's path and ``received_at``
    its modification time.
    """
    from pyspark.sql import functions as F

    texts = (spark.read.text(path, wholetext=True)
             .select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_modification_time").alias("received_at")))
    return texts.select(F.xxhash64("_path").alias("doc_id"),
                        F.lit(None).cast("long").alias("actor_id"), "text", "received_at")
