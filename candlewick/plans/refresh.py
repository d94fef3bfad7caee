"""The nightly batch refresh: clean the universe's bars, store them, rebuild the feature and
dashboard tables.

The clean universe bars are written once (the raw table, partitioned by ticker) and both
branches read that table back (already one bar per key, so only re-clustered by ticker), so
the landed table is scanned and cleaned once and each branch starts from stored data rather
than a long lineage.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators import universe as U
from candlewick.operators.features import dashboard_table as build_dashboard
from candlewick.operators.features import feature_table as build_features
from candlewick.operators.features import latest_per_ticker
from candlewick.plans.daily import DEFAULT_AS_OF, DEFAULT_GROUP, DEFAULT_START
from candlewick.session import new_work_dir, path_exists
from candlewick.sources import sinks, tables
from candlewick.sources.schemas import BARS, DASHBOARD_TABLE, FEATURE_TABLE

log = logging.getLogger(__name__)


class BatchRefreshError(RuntimeError):
    """One or both table branches of the batch refresh failed (see the failures folder)."""


def universe_clean_bars(spark: SparkSession, root: str, group: str = DEFAULT_GROUP,
                        start: str = DEFAULT_START, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean bars of the group's current members with ``start <= time <= as_of``.

    The semi join and the time range are applied before the ticker shuffle; the time range
    reaches the Parquet scan as pushed filters.
    """
    bars = B.between_times(tables.daily_bars(spark, root), start, as_of)
    members = U.current_members(tables.index_members(spark, root), group)
    return B.clean_daily_bars(U.in_universe(bars, members))


def build_feature_table(spark: SparkSession, root: str, group: str = DEFAULT_GROUP,
                        start: str = DEFAULT_START, as_of: str = DEFAULT_AS_OF,
                        keep_unlabelled: bool = False) -> DataFrame:
    """The 46-column model feature table of the universe (computed, not stored)."""
    return build_features(universe_clean_bars(spark, root, group, start, as_of), keep_unlabelled=keep_unlabelled)


def build_dashboard_table(spark: SparkSession, root: str, group: str = DEFAULT_GROUP,
                          start: str = DEFAULT_START, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 18-column serving table of the last year (computed, not stored)."""
    return build_dashboard(universe_clean_bars(spark, root, group, start, as_of), as_of)


def feature_table(spark: SparkSession, root: str, out_dir: str | None = None, **params) -> DataFrame:
    """Build the feature table, overwrite it at ``out_dir`` partitioned by ticker (an empty
    result keeps the old table) and return the stored table, read with its schema."""
    path = out_dir or new_work_dir(spark, "feature-table")
    sinks.write_feature_table(build_feature_table(spark, root, **params), path)
    return tables.read_feature_table(spark, path) if path_exists(spark, path) else \
        spark.createDataFrame([], FEATURE_TABLE)


def dashboard_table(spark: SparkSession, root: str, out_dir: str | None = None, **params) -> DataFrame:
    """Build the dashboard table, replace the serving table at ``out_dir`` (partitioned by
    year-month, sorted by ticker and time; an empty result keeps the old table) and return
    the stored rows."""
    path = out_dir or new_work_dir(spark, "dashboard-table")
    sinks.publish_dashboard(build_dashboard_table(spark, root, **params), path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], DASHBOARD_TABLE)
    return spark.read.schema(DASHBOARD_TABLE).parquet(path).select(*DASHBOARD_TABLE.fieldNames())


def latest_dashboard_snapshot(spark: SparkSession, root: str, **params) -> DataFrame:
    """The dashboard's newest row per ticker, all 18 columns."""
    return latest_per_ticker(build_dashboard_table(spark, root, **params))


def batch_refresh(spark: SparkSession, root: str, out_dir: str | None = None,
                  group: str = DEFAULT_GROUP, start: str = DEFAULT_START,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the nightly refresh and report rows written per universe ticker.

    Writes ``raw`` (clean bars, partitioned by ticker, every ticker kept), ``features``
    (partitioned by ticker) and ``dashboard`` (partitioned by ``ym``, sorted by ticker and
    time) under ``out_dir``. An empty branch result leaves that table as it was. A failing
    branch is logged and recorded in the ``failures`` folder without stopping the other, and
    the job then raises :class:`BatchRefreshError` naming every failed branch. Raises
    :class:`~candlewick.sources.sinks.EmptyInputError`, writing nothing, when no clean bar
    exists.
    """
    out = out_dir or new_work_dir(spark, "batch-refresh")
    raw_path, feat_path, dash_path = (os.path.join(out, n) for n in ("raw", "features", "dashboard"))
    sinks.write_raw_bars(universe_clean_bars(spark, root, group, start, as_of), raw_path)
    raw = spark.read.schema(BARS).parquet(raw_path)

    failures, written = [], {"raw"}
    for name, build, write in (
            ("features", lambda: build_features(B.cluster_by_ticker(raw)), lambda df: sinks.write_feature_table(df, feat_path)),
            ("dashboard", lambda: build_dashboard(B.cluster_by_ticker(raw), as_of), lambda df: sinks.publish_dashboard(df, dash_path))):
        try:
            if write(build()):
                written.add(name)
        except Exception as exc:  # one branch failing must not stop the other
            log.exception("batch refresh branch %s failed", name)
            failures.append((name, repr(exc)))
    if failures:
        spark.createDataFrame(failures, "branch string, error string").write.parquet(
            os.path.join(out, "failures", f"run={uuid.uuid4().hex}"))
        raise BatchRefreshError("batch refresh branches failed: " + "; ".join(f"{b}: {e}" for b, e in failures))

    def counts(path, schema, col):
        if os.path.basename(path) not in written:  # what is there comes from an earlier run
            return spark.createDataFrame([], f"ticker string, {col} bigint")
        return spark.read.schema(schema).parquet(path).groupBy("ticker").agg(F.count(F.lit(1)).alias(col))

    report = counts(raw_path, BARS, "raw_rows")
    report = report.join(counts(feat_path, FEATURE_TABLE, "feature_rows"), "ticker", "left")
    report = report.join(counts(dash_path, DASHBOARD_TABLE, "dashboard_rows"), "ticker", "left")
    return report.select("ticker", "raw_rows",
                         F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows"),
                         F.coalesce("dashboard_rows", F.lit(0)).cast("bigint").alias("dashboard_rows"))
