"""Prepares the document table for training: from raw rows to packed sequences.

Each stage reads what the one before it wrote. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import exact_dedup, language, minhash, packing, surrogates
from candlewick.session import new_work_dir

STAGES = [
    ("language identification", language.determined_documents),
    ("exact deduplication", exact_dedup.unique_documents),
    ("near-duplicate removal", minhash.distinct_documents),
    ("surrogates for personal data", surrogates.private_documents),
    ("sequence packing", packing.packed_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over ``<root>/documents.parquet`` and returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
