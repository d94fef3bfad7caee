"""Inputs that must be refused or told apart rather than quietly accepted.

All payloads and tables are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from candlewick.operators.universe import in_universe
from candlewick.plans import modeling, refresh
from candlewick.sources import tables
from candlewick.sources.schemas import BARS, FORECAST_MODELS
from tests.util import bars_df


def test_missing_feature_columns_are_named(spark, scratch):
    path = scratch + "/features"
    spark.createDataFrame([("AAA", 1.0)], "ticker string, close double").write.partitionBy("ticker").parquet(path)
    with pytest.raises(Exception, match="sma_5|SMA_5|volume"):
        modeling.M.model_inputs(tables.read_feature_table(spark, path))


def test_universe_keeps_the_column_order(spark):
    bars = bars_df(spark, {"AAA": [1.0], "BBB": [2.0]})
    kept = in_universe(bars, spark.createDataFrame([("AAA",)], "ticker string"))
    assert kept.columns == BARS.fieldNames() and kept.count() == 1


def test_refresh_counts_only_what_it_wrote(spark, scratch):
    root, out = scratch + "/in", scratch + "/out"
    spark.createDataFrame([("ALLSHARE", "AAA", None, None)], "index_code string, ticker string, added_on date, removed_on date") \
        .write.parquet(root + "/index_members.parquet")
    bars_df(spark, {"AAA": [10.0 + i % 7 for i in range(200)]}).write.parquet(root + "/daily_bars.parquet")
    days = dict(group="ALLSHARE", start="2020-01-01", as_of="2020-12-31")
    first = refresh.batch_refresh(spark, root, out, **days).first()
    assert first.raw_rows == 200 and first.feature_rows > 0
    again = refresh.batch_refresh(spark, root, out, **(days | {"as_of": "2020-01-31"})).first()
    assert again.raw_rows < 50 and again.feature_rows == 0


def test_models_without_scaler_bounds_are_not_scored(spark):
    good = (1, "AAA", 1, "linear", [0.1] * 751, [0.0] * 25, [1.0] * 25, 0.0, 1.0, "ok", None)
    unscaled = (2, "BBB", 1, "linear", [0.1] * 751, None, None, None, None, "ok", None)
    models = spark.createDataFrame([good, unscaled], FORECAST_MODELS)
    assert [r.model_id for r in modeling.M.usable_models(models).collect()] == [1]
