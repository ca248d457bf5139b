"""From crawled documents to token ids.

Poor texts go first, then all but one of each group of near-duplicates, then
texts that hold benchmark passages. Personal data in what is left is replaced by
its kind, and the texts are encoded.

``STAGES`` lists the steps. Each takes the session, the documents that the step
before kept and the folder of the companion tables. All but the last return
documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunscore.llm import bpe, decontaminate, near_duplicates, pii, quality
from sunscore.llm.jobs import ranks_path
from sunscore.plans.storage import work_path
from sunscore.sources.tables import read_table


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model, fitted on the labels, accepts."""
    model = quality.train_quality_model(docs, read_table(spark, base, "labels"))
    score = unused_name(docs, "score")
    return quality.score_quality(docs, model, score=score).where(F.col(score) >= quality.ACCEPTED).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Rows
    are told apart by id and text, and of rows equal in both one stays."""
    row = unused_name(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_duplicates.group_near_duplicates(rows, row).toDF(row, "_group").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("_group").agg(F.min_by(row, order).alias(row))
    return rows.join(kept, row, "left_semi").dropDuplicates([row]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no passage with a benchmark item. Rows are told apart
    by id and text, so rows with a null or repeated id are judged by their text."""
    row = unused_name(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    found = decontaminate.find_contamination(rows, read_table(spark, base, "benchmark"), key=row)
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data replaced and lengths brought in line."""
    return pii.redact_pii(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id`` and the token ids of its text."""
    return bpe.encode_texts(docs, ranks_path())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The token ids of the documents that all stages keep. Each stage's result
    is written to the shared work folder, so a lost executor repeats no earlier
    stage."""
    docs = read_table(spark, base, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
