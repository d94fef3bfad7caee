"""Small hand-built inputs for the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from candlewick.sources.schemas import BARS


def weekdays(start: dt.date, n: int) -> list[dt.datetime]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(dt.datetime(d.year, d.month, d.day))
        d += dt.timedelta(days=1)
    return out


def bars_df(spark, series: dict, start=dt.date(2020, 1, 1), volume=1000):
    """Daily bars: ``{ticker: [close, ...]}`` on consecutive weekdays, open=high=low=close."""
    rows = []
    for ticker, closes in series.items():
        for t, c in zip(weekdays(start, len(closes)), closes):
            v = volume if not callable(volume) else volume(len(rows))
            rows.append((t, float(c), float(c), float(c), float(c), v, ticker))
    return spark.createDataFrame(rows, BARS)
