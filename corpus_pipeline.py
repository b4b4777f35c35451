"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

Every stage takes the table its predecessor kept and returns the rows that
stay, with the columns unchanged; the last returns token ids. Between stages
the rows are written and read again, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagecast.llm import chunk_encoding, decontamination, near_duplicates, quality_classifier, quality_rules
from usagecast.llm.storage import Workspace
from usagecast.llm.tokenizer import tokenizer_text


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents far outside what is usual for their language and source."""
    return quality_rules.keep_good_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the byte network, trained on the labelled raw documents, finds poor."""
    raw = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_classifier.keep_high_quality(docs, labels, raw)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return near_duplicates.keep_one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces texts by token ids."""
    return chunk_encoding.token_id_table(docs, tokenizer_text())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table in `data_dir`."""
    docs, work = spark.read.parquet(f"{data_dir}/documents.parquet"), Workspace(spark)
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
