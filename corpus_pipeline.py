"""From raw documents to training sequences in five stages.

Each stage takes (session, documents, folder of the tables), works on everything
that the stage before kept, and returns the kept documents with all their columns;
the last returns packed sequences. ``run`` saves every stage's result as Parquet in
the shared folder of the session and reads it again for the next, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeframe.llm import decontamination, exact_copies, jobs, packing, quality_score, similar_texts, tokens
from lodgeframe.session import new_work_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = jobs.read(spark, folder, "labels").withColumnRenamed("quality", "label")
    return quality_score.fit(docs, labels).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts."""
    return similar_texts.without_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, jobs.read(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = jobs.read(spark, folder, "documents")
    work = new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
