"""Compaction of streaming tables and streamed answers to requests. All records are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrame

from candlewick.operators import requests as R
from candlewick.plans import intraday
from candlewick.sources.schemas import FEED_RECORDS

NAMES = ["ticks", "minute_bars", "ticker_stats"]


def tick(ticker, price, volume, time):
    return f'{{"ticker":"{ticker}","price":{price},"volume":{volume},"timestamp":"2024-12-{time}.000"}}'


FIRST = [[tick("AAA", 10, 1, "03T09:00:05"), tick("BBB", 7, 2, "03T09:00:09"), "junk"],
         [tick("AAA", 11, 3, "03T09:00:40"), tick("AAA", 12, 4, "04T09:00:01")]]
LATER = [[tick("AAA", 9, 5, "03T09:00:01"), tick("BBB", 8, 6, "05T10:00:00"), tick("CCC", 1, 7, "04T09:00:02")]]


def land(spark, folder, batches, start):
    at = dt.datetime(2024, 12, 3, 2, tzinfo=dt.timezone.utc)
    for k, payloads in enumerate(batches, start):
        rows = [(k, i, at + dt.timedelta(seconds=100 * k + i), p) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, FEED_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def test_answers_do_not_depend_on_how_requests_arrive(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")

    def answered(folder, **batches):
        rows = intraday.live_refresh_stats(spark, root, f"{scratch}/{folder}", **batches).collect()
        return {r.ticker: (r.avg_price and round(r.avg_price, 9), r.total_volume, r.ticks) for r in rows}

    once = answered("one", batches=1)
    assert once and once == answered("many", batches=3)
    assert once == answered("many")  # nothing new has arrived: a restart answers nothing again


def test_requests_for_one_ticker_and_day_are_spread(spark):
    at = "timestamp_ntz'2024-12-03 10:00:00'"
    requests = spark.range(20_000).selectExpr("id as request_id", f"{at} as requested_at", "'AAA' as ticker")
    minutes = spark.range(60).selectExpr(f"{at} - make_dt_interval(0, 0, id) as time", "1D as open", "1D as high", "1D as low",
                                         "1D as close", "id as volume", "'AAA' as ticker")
    days = R.day_bars(minutes)
    assert days.count() == R.BUCKETS and days.first()["_bars"][0]["ticker"] == "AAA"
    assert R.request_messages(requests, minutes).where("length(payload) > 100").count() == 20_000


def test_only_busy_days_are_copied(spark):
    at = "timestamp_ntz'2024-12-03 10:00:00'"
    requests = spark.range(12).selectExpr("id as request_id", f"{at} as requested_at", "if(id < 9, 'AAA', 'BBB') as ticker")
    minutes = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string").selectExpr(
        f"{at} as time", "1D as open", "1D as high", "1D as low", "1D as close", "1L as volume", "ticker")
    busy = R.busy_days(requests, least=5)
    days = R.day_bars(minutes, busy=busy)
    assert {r["ticker"]: r["count"] for r in days.groupBy("ticker").count().collect()} == {"AAA": R.BUCKETS, "BBB": 1}
    found = R.with_bars_so_far(requests, days, busy).collect()
    assert len(found) == 12 and all(len(r["_bars"]) == 1 for r in found)
