"""Session construction and lineage-cutting helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tidebook job relies on: UTC session time, ANSI mode
# (errors instead of silent nulls, hence try_* functions on untrusted text)
# and adaptive execution for runtime join selection, skew splitting and
# partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "tidebook",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with tidebook's settings (UTC, ANSI, adaptive execution, no UI)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """A folder that the driver and every executor can read and write.

    That is the session's checkpoint folder.  Where none is set, a session in
    local mode gets a temporary one; on a cluster the caller must set
    ``spark.checkpoint.dir``, as a machine's own folder is invisible to others.
    """
    found = checkpoint_dir(spark)
    if found is None:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidebook-"))
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path for a new folder of its own under the shared folder."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers, and cut its lineage.

    The result is written to the shared folder as Parquet (one job; an RDD
    checkpoint would compute it twice) and read back, so a lost executor
    never forces upstream work to rerun and later plans stay small.
    """
    path = new_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy per-row work over every core.

    A small input file is read as one partition, which would run regex-heavy
    extraction on a single core.  When the input has fewer partitions than
    the cluster has cores it is redistributed round-robin; large inputs are
    already split by the reader and pass through untouched (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def ship_by_value(module_name: str) -> None:
    """Send a module's Python code to the executors with each task.

    Python functions that run inside tasks (the ledger fold, streaming state
    functions) are pickled by reference by default, which needs the package
    installed on every executor.  Registering their module by value ships
    the code itself, so executors only need PySpark and pyarrow.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])

