"""Complete snapshots of the eight marketplace tables.

A snapshot is a folder ``<root>/<snapshot_id>/`` holding one Parquet
folder per table and, written last, ``_manifest`` (table name, rows
written, highest id).  Readers only use snapshots that have a manifest,
so a snapshot becomes visible only once every table is in it, and older
snapshots stay readable because nothing is ever rewritten in place.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidebook.sources import schemas

MANIFEST = "_manifest"


def new_snapshot_id() -> str:
    """A snapshot id from the current UTC time, sortable by age."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def write_snapshot(spark: SparkSession, tables: dict, root: str,
                   snapshot_id: str | None = None) -> DataFrame:
    """Write every table, then the manifest that publishes the snapshot."""
    snapshot_id = snapshot_id or new_snapshot_id()
    folder = os.path.join(root, snapshot_id)
    for name in schemas.MARKETPLACE:
        tables[name].select(*schemas.MARKETPLACE[name].fieldNames()) \
            .write.mode("errorifexists").parquet(os.path.join(folder, name))
    stats = [spark.read.parquet(os.path.join(folder, name))
             .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written"),
                  F.max("id").cast("long").alias("max_id"))
             for name in schemas.MARKETPLACE]
    manifest = reduce(DataFrame.unionByName, stats).coalesce(1)
    manifest.write.mode("errorifexists").parquet(os.path.join(folder, MANIFEST))
    return spark.read.parquet(os.path.join(folder, MANIFEST))


def published(spark: SparkSession, root: str) -> list[str]:
    """Snapshot ids under ``root`` whose manifest has been written, oldest first."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    ids = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), MANIFEST + "/_SUCCESS")):
            ids.append(name)
    return sorted(ids)


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str | None = None) -> dict:
    """The tables of one published snapshot (the latest by default)."""
    ids = published(spark, root)
    if not ids:
        raise FileNotFoundError(f"no published snapshot under {root}")
    chosen = snapshot_id or ids[-1]
    if chosen not in ids:
        raise FileNotFoundError(f"snapshot {chosen} is not published")
    folder = os.path.join(root, chosen)
    return {n: spark.read.schema(s).parquet(os.path.join(folder, n))
            for n, s in schemas.MARKETPLACE.items()}


# Reference SQL (DuckDB): what a snapshot of the tables as given records.
WRITE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_written, MAX(id) AS max_id FROM {name}"
    for name in schemas.MARKETPLACE)
