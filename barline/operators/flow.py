"""Buying pressure of traded instruments, and what prices did beside it and after news.

Prints are reduced to one row per instrument and hour first; everything after
that works on hours, whose number is bounded by an instrument's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def instrument_hours() -> WindowSpec:
    return Window.partitionBy("instrument_id").orderBy("hour")


def hourly_flow(prints: DataFrame) -> DataFrame:
    """Close, volume and flow of every instrument's hours with clean prints.

    ``flow`` is (bought - sold) / (bought + sold) by quantity, from -1 to 1. It is
    null if no print says which side it was on, or their quantities add up to 0.
    """
    of = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("qty"))), F.lit(0.0))
    hours = prints.groupBy("instrument_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.max_by("price", F.struct("ts", "trade_id")).alias("close"),
        F.sum("qty").alias("volume"),
        of("buy").alias("bought"),
        of("sell").alias("sold"),
    )
    return hours.withColumn("flow", F.try_divide(F.col("bought") - F.col("sold"), F.col("bought") + F.col("sold")))


def flow_correlations(hours: DataFrame, most: int = 24) -> DataFrame:
    """(instrument_id, lag, n, r): flow against the hourly return ``lag`` hours later, for lags from 0 to ``most``.

    ``hours`` has every hour of an instrument's span with ``close`` and ``flow``.
    r is null for fewer than two pairs, or if either side is constant over them.
    """
    returns = hours.select("instrument_id", "hour", "flow", (F.col("close") / F.lag("close").over(instrument_hours()) - 1).alias("ret"))
    later = F.array(*(F.struct(F.lit(k).alias("lag"), F.lead("ret", k).over(instrument_hours()).alias("ret")) for k in range(most + 1)))
    pairs = returns.select("instrument_id", "flow", later.alias("later")).select("instrument_id", "flow", F.explode("later").alias("p"))
    x, y = F.when(F.col("p.ret").isNotNull(), F.col("flow")), F.when(F.col("flow").isNotNull(), F.col("p.ret"))
    # Grouping by instrument first: the hours already lie together, so nothing is shuffled again.
    found = pairs.select("instrument_id", F.col("p.lag").alias("lag"), x.alias("x"), y.alias("y")).groupBy("instrument_id", "lag")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return found.agg(F.count("x").alias("n"), F.when(varies, r).alias("r"))


def indicator_moves(known: DataFrame) -> DataFrame:
    """(indicator, hour, move): hours at which an indicator's known value rose (``up``) or fell (``down``).

    ``known`` has each indicator's value at every hour. Publications that repeat
    the known value are no moves; revisions that alter it are.
    """
    before = F.lag("value").over(Window.partitionBy("indicator").orderBy("hour"))
    change = F.col("value") - before
    move = F.when(change > 0, "up").when(change < 0, "down")
    return known.select("indicator", "hour", move.alias("move")).where(F.col("move").isNotNull())


def changes_after(hours: DataFrame, moves: DataFrame, ahead: tuple[int, ...] = (1, 24, 168)) -> DataFrame:
    """What closes did in the ``k`` hours after each move, beside what they do after any hour.

    Returns (indicator, move, instrument_id, k, events, mean_change, rise_share, mean_any).
    ``hours`` has every hour of an instrument's span with its ``close``, and is read
    twice. Hours closer than ``k`` to the end of the span have no change.
    """
    later = (F.struct(F.lit(k).alias("k"), (F.lead("close", k).over(instrument_hours()) / F.col("close") - 1).alias("change")) for k in ahead)
    changes = hours.select("instrument_id", "hour", F.array(*later).alias("later"))

    def each(rows: DataFrame, *keep: str) -> DataFrame:
        cells = rows.select(*keep, "instrument_id", F.explode("later").alias("c"))
        return cells.select(*keep, "instrument_id", "c.k", "c.change").where(F.col("change").isNotNull())

    usual = each(changes).groupBy("instrument_id", "k").agg(F.avg("change").alias("mean_any"))
    after = each(changes.join(moves, "hour"), "indicator", "move").groupBy("indicator", "move", "instrument_id", "k").agg(
        F.count("*").alias("events"),
        F.avg("change").alias("mean_change"),
        F.avg((F.col("change") > 0).cast("double")).alias("rise_share"),
    )
    return after.join(usual, ["instrument_id", "k"]).select(
        "indicator", "move", "instrument_id", "k", "events", "mean_change", "rise_share", "mean_any"
    )
