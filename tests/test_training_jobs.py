"""Training jobs from bars to stored models and forecasts, on made-up bars."""

import numpy as np
import pandas as pd
import pytest
from candlewick.plans import modeling
from tests.util import bars_df


@pytest.fixture()
def market(spark, scratch):
    root = scratch + "/in"
    spark.createDataFrame([("ALLSHARE", t, None, None) for t in ("AAA", "BBB")],
                          "index_code string, ticker string, added_on date, removed_on date") \
        .write.parquet(root + "/index_members.parquet")
    bars_df(spark, {"AAA": [50 + i % 7 + i / 20 for i in range(190)], "BBB": [30 + i % 5 for i in range(190)]},
            volume=lambda i: 1000 + i % 11).write.parquet(root + "/daily_bars.parquet")
    return root


def test_windows_may_include_the_labelled_row(spark):
    rows = spark.createDataFrame([("A", i, [float(i)], float(i)) for i in range(4)], "ticker string, time int, x array<double>, y double")
    windows = lambda gap: [(r.y, [v[0] for v in r.x]) for r in modeling.M.sequences(rows, 2, gap=gap).orderBy("time").collect()]
    assert windows(1) == [(2, [0, 1]), (3, [1, 2])]
    assert windows(0) == [(1, [0, 1]), (2, [1, 2]), (3, [2, 3])]
