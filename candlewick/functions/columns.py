"""Scalar column functions.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code generation.
Division always goes through ``try_divide``: with ANSI mode on, a double divided by zero raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is present and neither NaN nor +/-infinity."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c) -> Column:
    """NaN and infinities become NULL; other values are kept."""
    c = _col(c)
    return F.when(is_finite(c), c)


def pct_of(numerator, denominator) -> Column:
    """``numerator / denominator * 100``; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator)) * F.lit(100.0)


def add_trading_days(ts, n) -> Column:
    """Add ``n >= 1`` weekdays to a timestamp, keeping the time of day; no holidays.

    A weekend start counts from the following Monday. With ``d`` the weekday (Monday 0) and
    ``s = min(d, 4) + n`` the result is ``ts + (7 * (s div 5) + s mod 5 - d)`` days.
    ``n <= 0`` returns the input.
    """
    ts = _col(ts)
    n = _col(n) if not isinstance(n, int) else F.lit(n)
    d = F.weekday(ts)
    s = F.least(d, F.lit(4)) + n
    days = F.lit(7) * F.floor(s / 5).cast("int") + F.pmod(s, F.lit(5)) - d
    return F.when(n <= 0, ts).otherwise(ts + F.make_dt_interval(days.cast("int")))


def epoch_micros_ntz(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive timestamp.

    Built from the calendar date and the clock fields, so the session time zone (and its
    daylight-saving gaps) never enters the arithmetic.
    """
    c = _col(c)
    day_us = F.unix_date(F.to_date(c)).cast("bigint") * F.lit(86_400_000_000)
    clock_us = (F.hour(c).cast("bigint") * 3600 + F.minute(c).cast("bigint") * 60) * 1_000_000
    sec_us = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return day_us + clock_us + sec_us


def utc_date(instant) -> Column:
    """UTC calendar date of an instant (``TIMESTAMP``), whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / 86_400_000_000).cast("int"))


def trim_whitespace(c) -> Column:
    """Strip leading and trailing white space, including tabs and line breaks."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_ticker(c) -> Column:
    """Ticker as typed -> trimmed and upper-cased; NULL when nothing is left."""
    t = F.upper(trim_whitespace(c))
    return F.when(F.length(t) > 0, t)


def json_bar_struct(prefix: str = "") -> Column:
    """A bar as a JSON-ready struct: non-finite numbers become NULL (written as ``null``)."""
    p = prefix
    return F.struct(
        F.col(f"{p}time").alias("time"),
        finite_or_null(f"{p}open").alias("open"),
        finite_or_null(f"{p}high").alias("high"),
        finite_or_null(f"{p}low").alias("low"),
        finite_or_null(f"{p}close").alias("close"),
        F.col(f"{p}volume").alias("volume"),
        F.col(f"{p}ticker").alias("ticker"),
    )


# Message time format: ISO local time with milliseconds, e.g. 2024-01-02T09:15:00.000.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def bars_to_json(bars_array) -> Column:
    """JSON array text of bar structs, times written in the message format, nulls kept."""
    return F.to_json(_col(bars_array), {
        "timestampNTZFormat": MESSAGE_TIME_FORMAT,
        "ignoreNullFields": "false",
    })
