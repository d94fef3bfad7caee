"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import materialize

SLICE_BYTES = 4_000_000
GIVEN_ID = 1 << 62  # ids from here on stand for rows that have no id of their own


def column_as(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    """``schema`` with column ``name`` of type ``kind``: in its place if there, else at the end."""
    fields = [T.StructField(name, kind) if f.name == name else f for f in schema.fields]
    return T.StructType(fields if name in schema.names else [*fields, T.StructField(name, kind)])


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``most`` bytes, one row at least.

    Arrow batches are cut by rows; long texts would make them large.
    """
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            rows = batch.num_rows - start
            while rows > 1 and batch.column(column).slice(start, rows).nbytes > most:
                rows = (rows + 1) // 2
            yield batch.slice(start, rows)
            start += rows


def with_columns(rows: pa.RecordBatch, names: list[str], made: dict[str, pa.Array]) -> pa.RecordBatch:
    """``rows`` as columns ``names``, those in ``made`` taken from there."""
    return pa.RecordBatch.from_arrays([made[n] if n in made else rows.column(n) for n in names], names)


def with_plain_names(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with its columns renamed by position, but for those ``used``.

    Nothing that a step adds can then clash with them; ``toDF(*docs.columns)`` brings the names back.
    """
    return docs.toDF(*[c if c in used else f"_{i}" for i, c in enumerate(docs.columns)])


def without_dropped(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``judge`` drops.

    ``judge`` takes doc_id and text and returns doc_id and kept. Rows that share a doc_id, or have
    none, are judged under ids made from their doc_id and text, so a decision on one never touches
    another. Of rows equal in both, one stays at most.
    """
    plain = with_plain_names(docs, "doc_id", "text")
    shared = plain.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    shared = materialize(shared.select(F.col("doc_id").alias("shared_id"), F.lit(True).alias("shared")), "shared-ids")
    if shared.isEmpty():
        dropped = judge(plain.select("doc_id", "text")).where(~F.col("kept")).select("doc_id")
        return plain.join(dropped, "doc_id", "left_anti").select(*plain.columns).toDF(*docs.columns)
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(GIVEN_ID - 1)) + F.lit(GIVEN_ID)
    known = plain.join(shared, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left") \
        .withColumn("own_id", F.when(F.col("shared"), made).otherwise(F.col("doc_id").cast("long")))
    judged = judge(known.select(F.col("own_id").alias("doc_id"), "text"))
    dropped = materialize(judged.where(~F.col("kept")).select(F.col("doc_id").alias("own_id")).distinct(), "dropped")
    left = known.join(dropped, "own_id", "left_anti")
    once = left.where(F.col("shared").isNull()).select(*plain.columns)
    again = left.where(F.col("shared")).dropDuplicates(["own_id"]).select(*plain.columns)
    return once.union(again).toDF(*docs.columns)
