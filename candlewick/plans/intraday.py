"""Jobs over one-minute bars and dashboard refresh requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators import intraday as I
from candlewick.operators import requests as R
from candlewick.operators import universe as U
from candlewick.operators.features import dashboard_rows
from candlewick.plans.daily import DEFAULT_GROUP
from candlewick.session import materialize, new_work_dir
from candlewick.sources import tables
from candlewick.sources.sinks import publish_messages, read_messages
from candlewick.streaming import jobs as S
from candlewick.streaming.source import backlog_stream, topic_stream

DEFAULT_DAY = "2024-12-20"
DEFAULT_AS_OF = "2024-12-20 14:00:00"


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """All one-minute bars, one per ticker and minute."""
    return I.one_bar_per_minute(tables.intraday_bars(spark, root))


def minute_bars_for_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One-minute bars of every ticker for one day (day filter pushed to the scan)."""
    return I.one_bar_per_minute(I.on_day(tables.intraday_bars(spark, root), day))


def recent_minute_bars(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       minutes: int = 15) -> DataFrame:
    """Bars of the day of ``as_of`` from ``as_of - minutes`` onwards."""
    raw = I.since(tables.intraday_bars(spark, root), as_of, minutes)
    return I.one_bar_per_minute(raw)


def daily_bars_from_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bars rolled up from one-minute bars."""
    return I.daily_from_minutes(minute_bars(spark, root))


def encode_bar_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's minute bars of each day as one JSON array message."""
    return I.encode_day_messages(minute_bars(spark, root))


def valid_refresh_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted/rejected status and normalised ticker of every refresh request."""
    return R.validate_requests(tables.refresh_requests(spark, root))


def requested_day_bars(spark: SparkSession, root: str) -> DataFrame:
    """For each accepted request, its ticker's bars of that day up to the request time."""
    req = R.accepted(valid_refresh_requests(spark, root)).select("request_id", "requested_at", "ticker")
    j = R.bars_so_far(req, minute_bars(spark, root))
    return j.select("request_id", "time", "open", "high", "low", "close", "volume", "ticker")


def intraday_dashboard(spark: SparkSession, root: str, group: str = DEFAULT_GROUP,
                       as_of: str = DEFAULT_AS_OF, days: int = 730) -> DataFrame:
    """The dashboard during trading hours: each current member's bar of the day so far.

    Minutes up to ``as_of`` make the day's bar. Its indicators are computed over the clean
    daily bars of the ``days`` before and that bar. Members without a bar today, or with too
    short a history for an indicator, are left out.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    day = F.to_date(now).cast("timestamp_ntz")
    members = U.current_members(tables.index_members(spark, root), group)
    landed = tables.daily_bars(spark, root).filter(
        (F.col("time") >= day - F.make_dt_interval(F.lit(days))) & (F.col("time") < day))
    minutes = I.on_day(tables.intraday_bars(spark, root), as_of).filter(F.col("time") <= now)
    today = I.daily_from_minutes(I.one_bar_per_minute(U.in_universe(minutes, members)))
    series = B.clean_daily_bars(U.in_universe(landed, members).unionByName(today))
    return dashboard_rows(series).filter(F.col("time") == day)


def intraday_refresh(spark: SparkSession, root: str, topic_dir: str | None = None,
                     rejects_dir: str | None = None) -> DataFrame:
    """Answer every valid refresh request with one message of its ticker's bars so far.

    Rejected requests are added with their status to ``rejects_dir``. The messages are
    published unkeyed to a folder of this run in ``topic_dir`` (a folder standing for the quote
    topic) and read back from there. Both default to fresh folders under the checkpoint root.
    """
    checked = valid_refresh_requests(spark, root)
    checked.filter(F.col("status") == "rejected").write.mode("append").parquet(
        rejects_dir or new_work_dir(spark, "rejected-requests"))
    req = R.accepted(checked).select("request_id", "requested_at", "ticker")
    messages = R.request_messages(req, minute_bars(spark, root))
    out = f"{topic_dir or new_work_dir(spark, 'quote-topic')}/run={uuid.uuid4().hex}"
    publish_messages(messages, out, keep=["request_id", "ticker"])
    return read_messages(spark, out).select("request_id", "ticker", F.col("value").alias("payload"))


def live_refresh_stats(spark: SparkSession, root: str, work_dir: str | None = None, batches: int = 4) -> DataFrame:
    """The intraday job from end to end: answers requests as they arrive and keeps statistics of the topic.

    One stream reads the requests in ``batches`` and publishes each one's bars of the day so far to the
    topic, another sets rejected requests aside, and a third follows the topic. With a ``work_dir``
    used before, all go on from their checkpoints. Returns the latest mean price, total volume and
    number of bars per ticker.
    """
    work = work_dir or new_work_dir(spark, "live-refresh")
    inbox, topic, log = (S.subdir(work, d) for d in ("requests", "topic", "stats"))
    requests = tables.refresh_requests(spark, root)
    stream = backlog_stream(requests, inbox, "request_id", batches)
    busy = materialize(R.busy_days(R.accepted(R.validate_requests(requests))), "busy-days")
    days = materialize(R.day_bars(minute_bars(spark, root), busy=busy), "day-bars")  # once, not for every micro-batch
    answers = S.start_answers(stream, days, busy, topic, S.subdir(work, "_ck_answers"), available_now=True)
    rejected = S.start_rejections(stream, S.subdir(work, "rejected"), S.subdir(work, "_ck_rejected"), available_now=True)
    S.run_to_end(answers)
    S.run_to_end(rejected)
    S.run_to_end(S.start_speed_layer(topic_stream(spark, topic), log, S.subdir(work, "_ck_stats"), available_now=True))
    return S.current_stats(spark.read.parquet(log)).select("ticker", "avg_price", "total_volume", "ticks")
