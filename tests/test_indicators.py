import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators import indicators as ind
from candlewick.operators.features import all_indicators, dashboard_table, feature_table
from candlewick.operators.recursive import add_recursive_indicators
from candlewick.sources.schemas import BARS
from tests.util import bars_df


def by_index(df, col):
    rows = df.orderBy("time").select(col).collect()
    return [r[0] for r in rows]


@pytest.fixture(scope="module")
def ramp(spark):
    return all_indicators(B.clean_daily_bars(bars_df(spark, {"RMP": list(range(1, 101))}))).cache()


def test_ramp_values_at_row_49(ramp):
    r = ramp.filter(F.col("time_idx") == 49).first()
    assert r.sma5 == pytest.approx(48)
    assert r.sma20 == pytest.approx(40.5)
    assert r.sma50 == pytest.approx(25.5)
    assert r.rsi14 == pytest.approx(100)
    assert r.bb_high == pytest.approx(52.032563, abs=1e-6)
    assert r.bb_low == pytest.approx(28.967437, abs=1e-6)
    assert r.macd == pytest.approx(6.713696, abs=1e-6)
    assert r.macd_signal == pytest.approx(6.585323, abs=1e-6)


def test_ramp_warm_up_rows(ramp):
    first = {}
    for col in ["rsi14", "bb_high", "historical_volatility_20", "macd", "macd_signal", "sma50"]:
        vals = by_index(ramp, col)
        first[col] = next(i for i, v in enumerate(vals) if v is not None)
    assert first == {"rsi14": 13, "bb_high": 19, "historical_volatility_20": 20, "macd": 25,
                     "macd_signal": 33, "sma50": 49}
    assert by_index(ramp, "macd")[25] == pytest.approx(5.259225, abs=1e-6)
    assert by_index(ramp, "macd_signal")[33] == pytest.approx(5.737528, abs=1e-6)


def test_ramp_feature_rows(spark):
    ft = feature_table(B.clean_daily_bars(bars_df(spark, {"RMP": list(range(1, 101))})))
    assert ft.count() == 46
    assert len(ft.columns) == 46


def test_flat_series(spark):
    df = all_indicators(B.clean_daily_bars(bars_df(spark, {"FLT": [10.0] * 60})))
    r = df.filter(F.col("time_idx") == 40).first()
    assert r.rsi14 == 100
    assert r.historical_volatility_20 == 0
    assert r.macd == pytest.approx(0)
    assert r.bb_high == r.bb_low == r.bb_mid == pytest.approx(10)


@pytest.mark.parametrize("prev,close,flag", [(100, 107, 1), (100, 106.98, 0), (100, 93.02, 0),
                                            (100, 93, -1), (0.1, 0.1, -1)])
def test_limit_flags(spark, prev, close, flag):
    df = ind.add_price_limits(B.clean_daily_bars(bars_df(spark, {"LIM": [prev, close]})))
    assert by_index(df, "ceiling_floor") == [0, flag]


def test_change_denominators(spark):
    df = ind.add_lags(ind.add_returns(B.clean_daily_bars(bars_df(spark, {"DEN": [100, 125]}))))
    r = df.orderBy("time").collect()[1]
    assert r.price_change_pct == pytest.approx(25)
    assert r.close_lag1_pct == pytest.approx(20)


def test_dirty_bars_are_dropped(spark):
    # Deliberately corrupted bars, made up for this test.
    t = [dt.datetime(2020, 1, d) for d in range(1, 9)]
    rows = [(t[0], 1.0, 1.0, 1.0, None, 5, "D"), (t[1], 1.0, 1.0, 1.0, float("nan"), 5, "D"),
            (t[2], 1.0, 1.0, 1.0, float("inf"), 5, "D"), (t[3], 1.0, 1.0, 1.0, 0.0, 5, "D"),
            (t[4], 1.0, 1.0, 1.0, -1.0, 5, "D"), (t[5], 1.0, 1.0, 1.0, 2.0, 0, "D"),
            (t[6], float("nan"), float("inf"), None, 2.0, 5, "D"), (None, 1.0, 1.0, 1.0, 2.0, 5, "D")]
    out = B.clean_daily_bars(spark.createDataFrame(rows, BARS)).collect()
    assert len(out) == 1
    assert out[0].open is None and out[0].high is None and out[0].low is None


def test_duplicate_key_keeps_largest_volume(spark):
    t = dt.datetime(2020, 1, 2)
    rows = [(t, 1.0, 1.0, 1.0, 2.0, 5, "D"), (t, 1.0, 1.0, 1.0, 3.0, 9, "D"), (t, 1.0, 1.0, 1.0, 3.0, 9, "D")]
    out = B.clean_daily_bars(spark.createDataFrame(rows, BARS)).collect()
    assert [(r.close, r.volume) for r in out] == [(3.0, 9)]


@pytest.mark.parametrize("n,rows", [(50, 0), (54, 0), (55, 1), (83, 29), (84, 30)])
def test_history_gates(spark, n, rows):
    rng = np.random.default_rng(n)
    closes = list(np.round(50 + np.cumsum(rng.normal(0, 0.5, n)), 2))
    ft = feature_table(B.clean_daily_bars(bars_df(spark, {"GAT": closes})))
    assert ft.count() == rows


def _ema(xs, a):
    out, e = [], None
    for x in xs:
        e = x if e is None else (1 - a) * e + a * x
        out.append(e)
    return out


def test_recursive_indicators_match_plain_recursion(spark):
    rng = np.random.default_rng(3)
    closes = list(np.round(20 + np.cumsum(rng.normal(0, 0.3, 300)), 2))
    df = add_recursive_indicators(B.clean_daily_bars(bars_df(spark, {"REC": closes})))
    got = df.orderBy("time").collect()
    gains = [0.0] + [max(b - a, 0.0) for a, b in zip(closes, closes[1:])]
    losses = [0.0] + [max(a - b, 0.0) for a, b in zip(closes, closes[1:])]
    up, down = _ema(gains, 1 / 14), _ema(losses, 1 / 14)
    fast, slow = _ema(closes, 2 / 13), _ema(closes, 2 / 27)
    line = [f - s for f, s in zip(fast, slow)]
    sig = [None] * 25 + _ema(line[25:], 0.2)
    for i, r in enumerate(got):
        rsi = None if i < 13 else (100.0 if down[i] == 0 else 100 - 100 / (1 + up[i] / down[i]))
        if rsi is None:
            assert r.rsi14 is None
        else:
            assert r.rsi14 == pytest.approx(rsi, abs=1e-9)
        if i < 25:
            assert r.macd is None
        else:
            assert r.macd == pytest.approx(line[i], abs=1e-9)
        if i < 33:
            assert r.macd_signal is None
        else:
            assert r.macd_signal == pytest.approx(sig[i], abs=1e-9)


def test_features_ignore_row_order_and_other_tickers(spark):
    rng = np.random.default_rng(5)
    a = list(np.round(30 + np.cumsum(rng.normal(0, 0.4, 120)), 2))
    b = list(np.round(60 + np.cumsum(rng.normal(0, 0.4, 90)), 2))
    alone = feature_table(B.clean_daily_bars(bars_df(spark, {"AAA": a}))).orderBy("time").collect()
    both = bars_df(spark, {"AAA": a, "BBB": b}).orderBy(F.rand(1)).repartition(5)
    mixed = feature_table(B.clean_daily_bars(both)).filter(F.col("ticker") == "AAA").orderBy("time").collect()
    assert len(alone) == len(mixed) == 120 - 54
    for x, y in zip(alone, mixed):
        for k, v in x.asDict().items():
            w = y[k]
            if isinstance(v, float):
                assert math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-9), k
            else:
                assert v == w, k


def test_dashboard_restarts_indicators_at_the_slice(spark):
    closes = list(range(1, 801))
    clean = B.clean_daily_bars(bars_df(spark, {"DSH": closes}, start=dt.date(2022, 1, 3)))
    as_of = "2024-12-31"
    dash = dashboard_table(clean, as_of)
    assert len(dash.columns) == 18
    rows = dash.orderBy("time").collect()
    start = dt.datetime(2024, 12, 31) - dt.timedelta(days=365)
    assert all(r.time >= start for r in rows)
    sliced = clean.filter(F.col("time") >= F.lit("2023-01-01").cast("timestamp_ntz"))
    first_in_slice = sliced.orderBy("time").first()
    assert rows[0].sma50 is not None and first_in_slice.time < rows[0].time
