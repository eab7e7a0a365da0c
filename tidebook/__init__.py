"""tidebook: a Spark-native data engine for a boat-charter marketplace.

Every job is a function from DataFrames to DataFrames.  Tables are read
from Parquet with explicit schemas (``tidebook.sources``), reusable column
expressions live in ``tidebook.functions``, relational jobs in
``tidebook.operators``, end-to-end jobs that read and write whole table
sets in ``tidebook.plans`` and Structured Streaming jobs in
``tidebook.streaming``.  ``tidebook.jobs`` exposes each job as a callable
of ``(spark, tables_dir)`` with documented default parameters.
"""

__all__ = ["jobs"]
