"""Sentiment and funding indicators as published, with revisions and resends.

A publication row says: for ``indicator`` over the period starting at
``period_start``, the value ``value_raw`` was published at ``published_at``.
Periods are revised later, sent twice, or published late; values are
sometimes unreadable text.

``latest_values`` keeps one row per (indicator, period_start): a grouped
``max_by`` on (published_at, revision, obs_id), which combines map-side.
``point_in_time`` answers "what was known at the end of each hour": a row
becomes usable at ``greatest(period_start, hour of published_at)`` and stays
usable, so the answer is a running maximum over rows ordered by that hour,
carried across an hourly grid in the same window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.functions.parsing import coerce_decimal

LATEST_DDL = (
    "indicator string, period_start timestamp, value double, "
    "published_at timestamp, versions bigint"
)


def parse_values(feed: DataFrame) -> DataFrame:
    """obs_id, indicator, value (decimal text or NULL), readable."""
    value = coerce_decimal("value_raw")
    return feed.select(
        "obs_id", "indicator", value.alias("value"), value.isNotNull().alias("readable")
    )


def readable(feed: DataFrame) -> DataFrame:
    return feed.withColumn("value", coerce_decimal("value_raw")).filter(
        F.col("value").isNotNull()
    )


def _rank_key():
    return F.struct("published_at", "revision", "obs_id")


def latest_from_readable(rows: DataFrame) -> DataFrame:
    """Latest readable value per (indicator, period_start) and its count of distinct publication times."""
    best = F.max_by(F.struct("value", "published_at"), _rank_key())
    return rows.groupBy("indicator", "period_start").agg(
        best.alias("__best"),
        F.count_distinct("published_at").alias("versions"),
    ).select(
        "indicator",
        "period_start",
        F.col("__best.value").alias("value"),
        F.col("__best.published_at").alias("published_at"),
        "versions",
    )


def latest_values(feed: DataFrame) -> DataFrame:
    return latest_from_readable(readable(feed))


def point_in_time(feed: DataFrame, last_hour) -> DataFrame:
    """(hour, indicator, period_start, value) known at the end of every hour.

    Hours run hourly up to ``last_hour`` (the latest period_start of the
    table, a timestamp literal). A row is usable from hour
    ``greatest(period_start, date_trunc('hour', published_at))`` on; among
    usable rows the greatest period_start wins, then the latest publication
    (ties: higher revision, larger obs_id).
    """
    rows = readable(feed).select(
        "indicator",
        F.greatest("period_start", F.date_trunc("hour", "published_at")).alias("t"),
        F.struct("period_start", "published_at", "revision", "obs_id", "value").alias("state"),
    )
    # One change point per indicator and hour, reduced map-side.
    changes = rows.groupBy("indicator", "t").agg(F.max("state").alias("state"))
    # An indicator first published after the last hour has no hour.
    firsts = changes.groupBy("indicator").agg(F.min("t").alias("__first")).where(F.col("__first") <= F.lit(last_hour).cast("timestamp"))
    grid = firsts.select(
        "indicator",
        F.explode(
            F.sequence("__first", F.lit(last_hour).cast("timestamp"), F.expr("INTERVAL 1 HOUR"))
        ).alias("t"),
        F.lit(None).cast(changes.schema["state"].dataType).alias("state"),
    )
    events = changes.select("indicator", "t", "state", F.lit(0).alias("kind")).unionByName(
        grid.select("indicator", "t", "state", F.lit(1).alias("kind"))
    )
    w = Window.partitionBy("indicator").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    known = events.withColumn("__known", F.max("state").over(w)).filter(F.col("kind") == 1)
    return known.select(
        F.col("t").alias("hour"),
        "indicator",
        F.col("__known.period_start").alias("period_start"),
        F.col("__known.value").alias("value"),
    )
