"""Tables that a stream appends to and a compaction keeps small, without either waiting for the other.

A micro-batch writes its rows to ``<table>/batch_id=N``, replaced on replay. A compaction folds all
finished batches into a few files under ``<table>/_compact`` and then writes a new list of live files to
``<table>/_live``. Spark marks a finished write with ``_SUCCESS``, so the newest list with that mark is
the valid one and the switch is a single step:

- A compaction that breaks off leaves the old list valid. Running it again starts afresh.
- A batch replayed after it was compacted changes nothing, since the list says up to which batch
  files were taken in.
- The stream keeps its checkpoint and goes on appending; later batches count besides the list.

Files that are no longer live are left for the storage's retention policy, so readers that still use
them finish in peace. A table belongs to one stream checkpoint, and one compaction runs at a time.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import path_exists

FILE_BYTES = 128 << 20  # size of a compacted file, about
LIVE = "through long, file string, low date, high date, bytes long"


def numbered(spark: SparkSession, folder: str, name: str) -> dict[int, str]:
    """The subfolders ``<name>=N`` of ``folder``, by N."""
    if not path_exists(spark, folder):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return {int(m[1]): os.path.join(folder, m[0]) for f in found if (m := re.fullmatch(rf"{name}=(\d+)", f.getPath().getName()))}


def finished(spark: SparkSession, folders: dict[int, str]) -> dict[int, str]:
    """Those whose write has finished."""
    return {n: p for n, p in folders.items() if path_exists(spark, os.path.join(p, "_SUCCESS"))}


@dataclass
class Live:
    """What a table consists of: compacted files, and the batches after number ``through``."""

    through: int = -1
    files: list = field(default_factory=list)
    batches: dict[int, str] = field(default_factory=dict)


def live(spark: SparkSession, table: str) -> Live:
    lists = finished(spark, numbered(spark, os.path.join(table, "_live"), "version"))
    out = Live()
    if lists:
        rows = spark.read.schema(LIVE).parquet(lists[max(lists)]).collect()
        out = Live(rows[0]["through"], [r for r in rows if r["file"]])
    out.batches = {n: p for n, p in finished(spark, numbered(spark, table, "batch_id")).items() if n > out.through}
    return out


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "batch_id"] + [T.StructField("batch_id", T.LongType())])


def read(spark: SparkSession, table: str, schema: T.StructType, paths: list[str]) -> DataFrame:
    return spark.read.schema(with_batch(schema)).option("basePath", table).parquet(*paths)


def stored(spark: SparkSession, table: str, schema: T.StructType, paths: list[str]) -> DataFrame:
    """The rows of some of the table's files or folders, with the number of their batch."""
    columns = with_batch(schema)
    return read(spark, table, schema, paths).select(*columns.names) if paths else spark.createDataFrame([], columns)


def live_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of ``table``, compacted or not, as ``schema`` and batch_id."""
    now = live(spark, table)
    return stored(spark, table, schema, [r["file"] for r in now.files]) \
        .unionByName(stored(spark, table, schema, list(now.batches.values())))


def compact(spark: SparkSession, table: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame] | None = None,
            day: str | None = None, parts: list[str] | None = None) -> None:
    """Folds the batches written since the last compaction into the compacted files.

    ``fold`` reduces partial rows of one key to one; without it, rows only move to larger files. ``day``
    names the expression of a key's date. Only files that hold one of the new rows' dates are then
    folded again, so the work follows the new rows and not the age of the table. ``parts`` are
    the columns to partition by.
    """
    now = live(spark, table)
    if not now.batches:
        return
    new = stored(spark, table, schema, list(now.batches.values()))
    again: list = []
    if fold and day:
        days = [r[0] for r in new.select(F.expr(day)).distinct().collect()]  # as many as there are trading days, at most
        again = [r for r in now.files if r["low"] is None or any(d is None or r["low"] <= d <= r["high"] for d in days)]
    elif fold:
        again = now.files
    merged = new.unionByName(stored(spark, table, schema, [r["file"] for r in again]))
    size = sum(r["bytes"] for r in again) + sum(map(folder_bytes(spark), now.batches.values()))
    count = max(1, size // FILE_BYTES)
    merged = fold(merged) if fold else merged
    target = os.path.join(table, "_compact", f"run={uuid.uuid4().hex}")
    keys = [*(parts or []), *([F.expr(day)] if day else [])]
    merged = merged.repartitionByRange(count, *keys) if keys else merged.repartition(count)
    merged.write.partitionBy(*(parts or [])).parquet(target)
    ends = [f(F.expr(day)) if day else F.lit(None).cast("date") for f in (F.min, F.max)]
    files = read(spark, table, schema, [target]).groupBy(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")) \
        .agg(ends[0].alias("low"), ends[1].alias("high"))
    through = F.lit(max(now.batches)).cast("long").alias("through")
    kept = spark.createDataFrame([tuple(r) for r in now.files if r not in again] or [(None,) * 5], LIVE)
    listed = files.select(through, "file", "low", "high", "bytes").unionByName(kept.withColumn("through", through))
    lists = os.path.join(table, "_live")
    number = max(numbered(spark, lists, "version"), default=0) + 1  # an unfinished list keeps its number
    listed.coalesce(1).write.parquet(os.path.join(lists, f"version={number}"))


def folder_bytes(spark: SparkSession) -> Callable[[str], int]:
    def size(folder: str) -> int:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return size


def file_count(spark: SparkSession, table: str) -> int:
    """Number of live data files."""
    now = live(spark, table)
    return len(now.files) + (len(spark.read.option("basePath", table).parquet(*now.batches.values()).inputFiles()) if now.batches else 0)
