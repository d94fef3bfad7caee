"""Job-level checks where no single SQL statement states the result."""

import math
import os

import numpy as np
import pytest

from candlewick.plans import daily, intraday, modeling, refresh
from candlewick.sources import sinks
from candlewick.sources.schemas import BARS


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_batch_refresh_counts_and_layout(spark, sf, scratch):
    report = {r.ticker: r for r in refresh.batch_refresh(spark, sf, out_dir=scratch).collect()}
    feats = {r.ticker: r["count"] for r in refresh.build_feature_table(spark, sf).groupBy("ticker").count().collect()}
    dash = {r.ticker: r["count"] for r in refresh.build_dashboard_table(spark, sf).groupBy("ticker").count().collect()}
    raw = {r.ticker: r["count"] for r in refresh.universe_clean_bars(spark, sf).groupBy("ticker").count().collect()}
    assert set(report) == set(raw)
    for t, r in report.items():
        assert r.raw_rows == raw[t]
        assert r.feature_rows == feats.get(t, 0)
        assert r.dashboard_rows == dash.get(t, 0)
    assert any(n.startswith("ticker=") for n in os.listdir(os.path.join(scratch, "raw")))
    assert any(n.startswith("ticker=") for n in os.listdir(os.path.join(scratch, "features")))
    assert all(n.startswith("ym=") or n.startswith("_") or n.startswith(".") for n in os.listdir(os.path.join(scratch, "dashboard")))


def test_empty_results_keep_existing_tables(spark, scratch):
    # A one-row table made up for this test.
    path = os.path.join(scratch, "features")
    one = spark.createDataFrame([(None, 1.0, 1.0, 1.0, 1.0, 1, "AAA")], BARS)
    assert sinks.write_feature_table(one, path)
    assert not sinks.write_feature_table(one.limit(0), path)
    assert spark.read.parquet(path).count() == 1
    assert not sinks.publish_dashboard(one.limit(0), os.path.join(scratch, "dash"))
    assert not os.path.exists(os.path.join(scratch, "dash"))
    with pytest.raises(sinks.EmptyInputError):
        sinks.write_raw_bars(one.limit(0), os.path.join(scratch, "raw"))


def test_bar_rejects_quarantine(spark, sf, scratch):
    counts = daily.bar_rejects(spark, sf, quarantine_dir=scratch).collect()
    landed = {r.ticker: r["count"] for r in spark.read.parquet(f"{sf}/daily_bars.parquet").groupBy("ticker").count().collect()}
    per = {}
    for r in counts:
        per[r.ticker] = per.get(r.ticker, 0) + r.rows
    assert per == landed
    q = spark.read.parquet(scratch)
    rejected = sum(r.rows for r in counts if r.reason != "kept")
    assert q.count() == rejected
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"no_time", "bad_close", "bad_volume", "duplicate"}


def test_least_squares_fit_on_training_samples(spark, sf, scratch):
    fitted = {(r.ticker, r.time): (r.y, r.fitted)
              for r in modeling.fit_linear_pooled_model(spark, sf, registry_dir=scratch).collect()}
    samples = modeling.training_sequences(spark, sf).collect()
    x = np.array([np.concatenate(r.x) for r in samples])
    y = np.array([r.y for r in samples])
    f = np.array([fitted[(r.ticker, r.time)][1] for r in samples])
    resid = y - f
    spread = y.std()
    assert abs(resid.mean()) < 1e-6 * spread
    assert np.max(np.abs(x.T @ resid)) / len(y) < 1e-5 * spread
    ref, *_ = np.linalg.lstsq(np.hstack([x, np.ones((len(y), 1))]), y, rcond=None)
    assert np.allclose(f, np.hstack([x, np.ones((len(y), 1))]) @ ref, atol=1e-4 * spread)
    reg = spark.read.parquet(os.path.join(scratch, "forecast_models.parquet")).first()
    assert reg.ticker is None and reg.horizon == 1 and len(reg.weights) == 751 and reg.status == "ok" and reg.model_id is not None


def test_feature_and_dashboard_jobs_store_their_tables(spark, sf, scratch):
    feat_dir, dash_dir = os.path.join(scratch, "f"), os.path.join(scratch, "d")
    stored = refresh.feature_table(spark, sf, out_dir=feat_dir)
    assert stored.count() == refresh.build_feature_table(spark, sf).count()
    assert any(n.startswith("ticker=") for n in os.listdir(feat_dir))
    dash = refresh.dashboard_table(spark, sf, out_dir=dash_dir)
    assert len(dash.columns) == 18 and dash.count() > 0
    assert any(n.startswith("ym=") for n in os.listdir(dash_dir))


def test_refresh_runs_share_a_topic_without_mixing(spark, data_root, scratch):
    root, topic, rejects = os.path.join(data_root, "sf0.001"), scratch + "/topic", scratch + "/rejects"
    status = {r.status: r["count"] for r in intraday.valid_refresh_requests(spark, root).groupBy("status").count().collect()}
    for run in (1, 2):
        assert intraday.intraday_refresh(spark, root, topic, rejects).count() == status["accepted"]
        assert spark.read.parquet(rejects).count() == run * status.get("rejected", 0)
