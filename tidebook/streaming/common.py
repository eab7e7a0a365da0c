"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidebook.session import shared_dir

BATCH_BYTES = 1 << 30
_KNOWN = "batch long, path string"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's sink and checkpoint, in the session's shared folder."""
    return f"{shared_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"


def drain(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def save_state(state: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Keep what a stream knows after a batch beside its checkpoint.

    The table is written first and named afterwards, so a batch that stops
    halfway leaves nothing that :func:`load_state` would read.
    """
    path = f"{checkpoint}/known/tables/{uuid.uuid4().hex}"
    state.write.parquet(path)
    (state.sparkSession.createDataFrame([(batch_id, path)], _KNOWN).coalesce(1)
     .write.mode("append").parquet(f"{checkpoint}/known/batches"))


def load_state(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame | None:
    """What was known before a batch, or None before the first."""
    if batch_id == 0:
        return None
    named = spark.read.schema(_KNOWN).parquet(f"{checkpoint}/known/batches")
    return spark.read.parquet(named.where(F.col("batch") == batch_id - 1).first()["path"])


def file_stream(spark: SparkSession, schema, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files read as a stream, ``files_per_batch`` files per micro-batch.

    With None a micro-batch takes files up to ``BATCH_BYTES``, so a long
    backlog of small files does not become as many batches.

    ``source`` is a folder of files, or one file (then its folder is the
    base path and only that file is read).
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_dir(spark, source):
        return reader.parquet(source)
    # The file source only honours basePath for glob paths, so the single
    # file is named by a glob that matches exactly it.
    folder, name = source.rstrip("/").rsplit("/", 1)
    pattern = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.option("basePath", folder).parquet(pattern)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()
