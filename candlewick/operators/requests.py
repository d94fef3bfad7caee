"""Dashboard refresh requests: validation and the bars each request asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import bars_to_json, finite_or_null, normalize_ticker

PRICES = ["open", "high", "low", "close"]
BAR_FIELDS = ["time", *PRICES, "volume", "ticker"]
BUCKETS = 16  # tasks that share the requests for a busy ticker and day
BUSY = 1000   # requests for one ticker and day above which they are shared out


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalise the typed ticker (trimmed, upper case) and accept or reject each request."""
    t = normalize_ticker("ticker")
    return requests.select(
        "request_id", "requested_at", t.alias("ticker"),
        F.when(t.isNull(), "rejected").otherwise("accepted").alias("status"))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == "accepted").drop("status")


def busy_days(requests: DataFrame, least: int = BUSY) -> DataFrame:
    """Each ticker and day that more than ``least`` of ``requests`` ask for: at most one for so many requests."""
    asked = requests.groupBy("ticker", F.to_date("requested_at").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    return asked.where(F.col("_n") > least).select("ticker", "_day", F.lit(True).alias("_busy"))


def day_bars(minutes: DataFrame, buckets: int = BUCKETS, busy: DataFrame | None = None) -> DataFrame:
    """Each ticker's bars of each day in one array, once for every bucket of requests.

    A day of one ticker is a few hundred minutes, so the arrays are small however many requests
    ask for them. With ``busy`` (see :func:`busy_days`), all other days have a single bucket.
    """
    copies = F.lit(buckets)
    days = minutes.groupBy(F.col("ticker"), F.to_date("time").alias("_day")) \
        .agg(F.sort_array(F.collect_list(F.struct(*BAR_FIELDS))).alias("_bars"))
    if busy is not None:
        days = days.join(F.broadcast(busy), ["ticker", "_day"], "left")
        copies = F.when(F.col("_busy"), copies).otherwise(1)
    return days.select("ticker", "_day", "_bars", F.explode(F.sequence(F.lit(0), copies - 1)).alias("_bucket"))


def with_bars_so_far(requests: DataFrame, days: DataFrame, busy: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``requests`` with ``_bars``: their ticker's bars of the day up to the request time, maybe none.

    ``days`` comes from :func:`day_bars` with the same ``busy`` and ``buckets``. Requests join the day's
    array, not its bars. Those for a busy day are dealt to buckets by their id: a ticker that everyone
    asks for at the open is spread over ``buckets`` tasks. There is no aggregation by request, so
    the same plan answers a stream of requests.
    """
    r = requests.withColumn("_day", F.to_date("requested_at")).join(F.broadcast(busy), ["ticker", "_day"], "left") \
        .withColumn("_bucket", F.when(F.col("_busy"), F.pmod(F.xxhash64("request_id"), F.lit(buckets)).cast("int")).otherwise(0))
    j = r.drop("_busy").join(days, ["ticker", "_day", "_bucket"], "left")
    so_far = F.filter(F.coalesce("_bars", F.array()), lambda b: b["time"] <= F.col("requested_at"))
    return j.withColumn("_bars", so_far).drop("_day", "_bucket")


def bars_so_far(requests: DataFrame, minutes: DataFrame) -> DataFrame:
    """One row per request and bar of its ticker and day up to the request time."""
    busy = busy_days(requests)
    j = with_bars_so_far(requests, day_bars(minutes, busy=busy), busy).select(*requests.columns, F.explode("_bars").alias("_b"))
    return j.select(*requests.columns, *[F.col(f"_b.{c}") for c in BAR_FIELDS if c != "ticker"])


def request_messages(requests: DataFrame, minutes: DataFrame) -> DataFrame:
    """One message per accepted request: a JSON array of its bars so far (``[]`` if none).

    A repeated request gets its own message.
    """
    busy = busy_days(requests)
    return day_messages(requests, day_bars(minutes, busy=busy), busy)


def day_messages(requests: DataFrame, days: DataFrame, busy: DataFrame) -> DataFrame:
    """The messages of :func:`request_messages` from ready ``days``; ``requests`` may be a stream."""
    bars = F.transform("_bars", lambda b: F.struct(*[
        (finite_or_null(b[c]) if c in PRICES else b[c]).alias(c) for c in BAR_FIELDS]))
    return with_bars_so_far(requests, days, busy).select("request_id", "ticker", bars_to_json(bars).alias("payload"))
