"""The training-data operators applied to whole tables, with production parameters.

Each function takes a session and the folder that holds the tables
``documents``, ``embeddings``, ``pages`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm import (
    archive, mixing, neighbours, packing, pivots, quality, repeats, simhash, token_files, toxicity,
    urls, whitening,
)
from tidebook.llm.tokens import read_definition, tokenizer_path
from tidebook.llm.urls import Rule
from tidebook.session import new_folder

URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents by SimHash: doc_id, fingerprint, component_id."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    return quality.score_quality(_table(spark, tables_dir, "documents"),
                                 _table(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece, with a checksum of its ids."""
    tokenizer = read_definition(tokenizer_path("byte_bpe_50k.json"))
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"),
                                   _table(spark, tables_dir, "labels"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the mixture of sources: doc_id, source, position, release, deadline."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs).select("row.doc_id", "row.source", "position", "release", "deadline")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: vec_id, n_links, component_id, kept."""
    return pivots.near_duplicates(_table(spark, tables_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vec_id: query_id, rank, vec_id, score."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by rules and trees: page_id, host, path, rule, verdict, blocked."""
    return urls.judge(_table(spark, tables_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to a content-addressed archive and read back, one row per record."""
    folder = new_folder(spark, "archives")
    archive.write_archive(_table(spark, tables_dir, "pages"), folder)
    return archive.read_index(spark, folder)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids written to files and read back: doc_id, start, n_tokens, ids_crc32."""
    folder = new_folder(spark, "token_files")
    token_files.write_ids(_table(spark, tables_dir, "documents"), folder,
                          read_definition(tokenizer_path("word_bpe_49k.json")))
    return token_files.read_ids(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings' four leading whitened components: one row per vector and component."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    left = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    removed = F.reduce("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
