"""Exact deduplication of texts by a 128-bit digest, confirmed on the texts' bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import without_dropped

WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; null becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def exact_copies(docs: DataFrame, digest=F.md5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which row stands for its text.

    Texts are equal when they are identical without white space; null counts as empty. Of equal
    texts the longest original stays, then the one with the smallest doc_id. Rows are grouped by
    ``digest`` and the text itself, so texts that share a digest stay apart: Spark compares the
    bytes of grouping keys. Copies are counted where they are read, before the shuffle, and the
    way back to single rows carries digests only. An empty table gives an empty result; columns
    other than doc_id and text are left out.
    """
    text = without_white_space(F.col("text"))
    rows = docs.select(F.col("doc_id"), text.alias("body"), F.length(F.coalesce("text", F.lit(""))).alias("chars")) \
        .withColumn("digest", digest("body"))
    best = F.max_by("doc_id", F.struct(F.col("chars"), -F.col("doc_id")))
    groups = rows.groupBy("digest", "body").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    return rows.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256")) \
        .join(groups, ["digest", "text_sha256"]) \
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark, root: str) -> DataFrame:
    """Exact copies in the document table."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet"))


def unique_documents(spark, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one row of each text: the one that :func:`exact_copies` keeps.

    Rows may share a doc_id or have none. Null and empty texts count as one text.
    """
    return without_dropped(docs, exact_copies)
