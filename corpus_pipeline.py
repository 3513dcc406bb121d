"""From raw documents to token IDs for language-model training.

Each stage takes what the one before it kept. Stages but the last return the
columns of the documents table; results in between are written to the cluster's
shared checkpoint folder, so that a lost executor never costs a finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import bpe, decontamination, quality_model, repeated_passages, simhash
from ordermart.llm.storage import Stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model, learned from the labels table, scores as poor."""
    model = quality_model.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.good_documents(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keeps the document with the smallest ID."""
    return simhash.without_near_duplicates(docs, words_per_shingle=3, distance=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 13 words or more that an earlier document has already out of the texts."""
    return repeated_passages.cut_documents(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark table."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token IDs of each document, with the vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, vocabulary, keep_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in `sf_dir`."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        kept = Stored(stage(spark, docs, sf_dir), f"stage-{name}")
        if before:
            before.discard()
        docs, before = kept.df, kept
    return docs
