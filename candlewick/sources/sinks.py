"""Table writers and the message topic sink.

Writers compute first and replace second: the result is persisted (memory, spilling to
disk) so the emptiness check and the write share one computation, and an empty result
leaves the existing table alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EmptyInputError(RuntimeError):
    """Raised when a job that must write something has no rows at all."""


def overwrite_partitioned(df: DataFrame, path: str, partition_by: list[str],
                          sort_within: list[str] | None = None, keep_on_empty: bool = True,
                          dynamic: bool = False, spread: bool = False) -> bool:
    """Overwrite the Parquet table at ``path`` partitioned by ``partition_by``.

    Rows are clustered by the partition columns first, so each task writes few files per
    partition, then sorted within the task by ``sort_within`` (cheap min/max statistics for
    data skipping). Returns False, leaving the table untouched, when ``df`` is empty and
    ``keep_on_empty`` is set. With ``dynamic`` only the partitions present in ``df`` are
    replaced. With ``spread`` a large partition is written by several tasks, each a range of
    ``sort_within``.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if keep_on_empty and df.isEmpty():
            return False
        out = df.repartitionByRange(*partition_by, *sort_within) if spread else df.repartition(*partition_by)
        if sort_within:
            out = out.sortWithinPartitions(*partition_by, *sort_within)
        writer = out.write.mode("overwrite").partitionBy(*partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        writer.parquet(path)
        return True
    finally:
        df.unpersist()


def write_raw_bars(bars: DataFrame, path: str) -> bool:
    """Overwrite the raw bar table partitioned by ticker; empty input raises (nothing to do)."""
    bars = bars.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if bars.isEmpty():
            raise EmptyInputError("no clean bars to store")
        return overwrite_partitioned(bars, path, ["ticker"], ["time"], keep_on_empty=False)
    finally:
        bars.unpersist()


def write_feature_table(features: DataFrame, path: str) -> bool:
    """Overwrite the feature table partitioned by ticker; empty input keeps the old table."""
    return overwrite_partitioned(features, path, ["ticker"], ["time"])


def publish_dashboard(dashboard: DataFrame, path: str) -> bool:
    """Replace the serving table, partitioned by ``ym`` (yyyyMM of time) and sorted by
    ticker and time within each file; empty input keeps the old table."""
    df = dashboard.withColumn("ym", F.date_format("time", "yyyyMM"))
    return overwrite_partitioned(df, path, ["ym"], ["ticker", "time"], spread=True)


def write_forecasts(forecasts: DataFrame, path: str) -> bool:
    """Replace the forecast table (Snappy Parquet); nothing is written when it is empty."""
    forecasts = forecasts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if forecasts.isEmpty():
            return False
        forecasts.write.mode("overwrite").option("compression", "snappy").parquet(path)
        return True
    finally:
        forecasts.unpersist()


def publish_messages(messages: DataFrame, target: str, value: str = "payload",
                     keep: list[str] | None = None, kafka_servers: str | None = None) -> None:
    """Publish each row's ``value`` column unkeyed.

    With ``kafka_servers`` the rows go to topic ``target`` through Spark's Kafka sink (the
    connector must be on the classpath). Otherwise ``target`` is a folder standing for the
    topic: Parquet rows with a ``value`` column, plus ``keep`` columns as message headers.
    """
    cols = [F.col(value).alias("value")] + [F.col(c) for c in (keep or [])]
    if kafka_servers:
        (messages.select(F.col(value).alias("value"))
                 .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                 .option("topic", target).save())
        return
    messages.select(*cols).write.mode("append").parquet(target)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published to a topic folder by :func:`publish_messages`."""
    return spark.read.parquet(folder)
