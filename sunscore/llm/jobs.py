"""Training-data jobs over a folder of tables.

Each job takes the session and the folder that holds ``documents.parquet`` and
its companion tables, and returns one row per input row unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunscore.llm import (
    bpe,
    clustering,
    decontaminate,
    labelled,
    language,
    line_dedup,
    near_duplicates,
    neighbours,
    pii,
    quality,
    sharding,
    toxicity,
    vector_codes,
    warc,
)
from sunscore.plans.storage import work_path
from sunscore.sources.tables import read_table

SHARDS = 40
RANKS_FILE = "byte_bpe_50k.tiktoken"


def ranks_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, now and with one shard more."""
    return sharding.assign_shards(read_table(spark, base, "documents"), SHARDS)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is benchmark text."""
    found = decontaminate.find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return decontaminate.summarize_contamination(found)


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    return pii.summarize_pii(pii.detect_pii(read_table(spark, base, "documents")))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document's encoding and round trip."""
    return bpe.encode_texts(read_table(spark, base, "documents"), ranks_path(), digests=True)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, base, "documents")
    held_out = labelled.in_fold("doc_id", 4, 2)
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the
    labels."""
    docs = read_table(spark, base, "documents")
    held_out = labelled.in_fold("doc_id", 4, 2)
    model = quality.train_quality_model(docs, read_table(spark, base, "labels").where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    accepted = (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", accepted)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, base, "documents")
    held_out = labelled.in_fold("doc_id", 5, 0)
    model = toxicity.train_toxicity_model(docs, read_table(spark, base, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to a WARC archive in the shared work folder, then read
    the archive back."""
    folder = work_path(spark, "pages")
    warc.write_archive(read_table(spark, base, "pages"), folder)
    return warc.read_archive(spark, folder, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    vectors = read_table(spark, base, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, base, "documents"))


def vector_codes_of_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every vector as four bytes, with the error of that."""
    return vector_codes.compress_vectors(read_table(spark, base, "embeddings"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster that every vector belongs to."""
    return clustering.cluster_vectors(read_table(spark, base, "embeddings"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that many documents repeat."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
