"""Raw documents to packed training sequences, in five stages.

``run`` applies the stages in order.  Each takes the documents its predecessor
kept and is written as Parquet before the next one reads it, so a lost machine
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.llm import mixing, packing, quality, simhash, toxicity
from tidebook.llm.tokens import read_definition, tokenizer_path
from tidebook.session import materialize


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is of good quality."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def civil_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def distinct_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, ordered so that every stretch holds the sources in their target proportions."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed into training sequences: one row per piece.

    Along sequence_id the documents keep the order of the mixture, but for
    the few hundred among which packing chooses.
    """
    return packing.pack(mixing.stored_order(docs), read_definition(tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality", good_text),
    ("toxicity", civil_text),
    ("near-duplicates", distinct_text),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
