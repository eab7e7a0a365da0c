"""Drafts from announcements as they arrive (stateless).

The same column expressions as the batch extraction run on each
micro-batch; nothing is kept between batches, so the job scales with the
arrival rate and resumes from its checkpoint after a stop without losing
or repeating a draft (the Parquet sink commits each batch once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidebook.functions.text import is_blank
from tidebook.operators.announcements import DEFAULT_YEAR, extract_announcements
from tidebook.operators.imports import draft_imports
from tidebook.sources import schemas
from tidebook.streaming.common import file_stream


def draft_stream(stream: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Prefilled import drafts for every non-blank announcement in the stream."""
    kept = stream.filter(~is_blank(F.col("text")))
    return draft_imports(extract_announcements(kept, year))


def run_announcement_drafts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            year: int = DEFAULT_YEAR, files_per_batch: int = 1):
    """Turn every announcement file available now into drafts in ``sink``; resumable."""
    stream = file_stream(spark, schemas.ANNOUNCEMENTS, source, files_per_batch)
    return (draft_stream(stream, year).writeStream.format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
