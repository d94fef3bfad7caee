"""Readers for the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.session import ship_package, table_path
from candlewick.sources.schemas import FEATURE_TABLE, SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (any Spark path works)."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars")


def intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intraday_bars")


def index_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_members")


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")


def refresh_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "refresh_requests")


def forecast_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_models")


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored feature table (partitioned by ticker) with its declared schema.

    Passing the schema keeps ``ticker`` text even when partition directories look numeric.
    Columns that the files lack stay absent, so that readers can name them.
    """
    ship_package(spark)
    stored = set(spark.read.parquet(path).columns)
    fields = [f for f in FEATURE_TABLE.fields if f.name in stored]
    return spark.read.schema(StructType(fields)).parquet(path).select(*[f.name for f in fields])
