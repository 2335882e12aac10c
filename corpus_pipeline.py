"""From raw documents to token ids: quality, near copies, benchmark leaks, secrets, encoding.

Each stage takes what the one before it kept, as written to the shared
checkpoint folder, so a stage can be run again alone and keeps no long lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.encoding import encode_texts
from skyledger.llm.leaks import drop_leaks
from skyledger.llm.quality import keep_good
from skyledger.llm.secrets import mask_secrets
from skyledger.llm.similar import keep_one_of_each
from skyledger.sources.sinks import checkpoint_dir
from skyledger.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learnt from the labelled ones."""
    return keep_good(docs, read_table(spark, "labels", root=sf_dir))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return drop_leaks(docs, read_table(spark, "benchmark", root=sf_dir))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets masked."""
    return mask_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs).select("doc_id", "ids")


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("benchmark_leaks", benchmark_leaks),
    ("secrets", secrets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``; returns the last one's result."""
    docs = read_table(spark, "documents", root=sf_dir)
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
