"""Index membership: the universe a refresh works on.

The membership table is tiny next to the bars (one row per ticker spell), but it still grows
with the number of listed tickers, so joins against it are left to the optimizer's size check
(broadcast below ``spark.sql.autoBroadcastJoinThreshold``, a shuffle join above it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_members(members: DataFrame, group: str) -> DataFrame:
    """Distinct tickers with a current (``removed_on`` NULL) row in ``group``."""
    return (members.filter((F.col("index_code") == group) & F.col("removed_on").isNull())
                   .select("ticker").distinct())


def in_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows of ``bars`` whose ticker is a member (semi join: rows are never repeated)."""
    return bars.join(universe.select("ticker"), "ticker", "left_semi").select(*bars.columns)


def membership_changes(members: DataFrame, group: str, from_day, to_day) -> DataFrame:
    """Tickers that joined or left ``group`` with the change day in ``[from_day, to_day]``."""
    m = members.filter(F.col("index_code") == group)
    lo = F.lit(from_day).cast("date")
    hi = F.lit(to_day).cast("date")
    joined = m.select("ticker", F.lit("joined").alias("change"), F.col("added_on").alias("day"))
    left = m.select("ticker", F.lit("left").alias("change"), F.col("removed_on").alias("day"))
    both = joined.unionByName(left)
    return both.filter(F.col("day").isNotNull() & (F.col("day") >= lo) & (F.col("day") <= hi)).distinct()


def with_groups_of_the_day(bars: DataFrame, members: DataFrame) -> DataFrame:
    """``bars`` once for each group that the ticker belonged to on the bar's day (``index_code``).

    A ticker's few spells travel as one array, so repeated rows and overlapping spells never
    multiply bars.
    """
    spells = members.groupBy("ticker").agg(F.collect_set(F.struct("index_code", "added_on", "removed_on")).alias("_spells"))
    day = F.to_date("time")
    held = F.filter("_spells", lambda s: (s["added_on"] <= day) & (s["removed_on"].isNull() | (s["removed_on"] > day)))
    codes = F.array_distinct(F.transform(held, lambda s: s["index_code"]))
    return bars.join(spells, "ticker").select(*bars.columns, F.explode(codes).alias("index_code"))
