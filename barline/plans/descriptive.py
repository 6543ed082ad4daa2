"""Descriptive jobs: ingest, profiling, rebasing, returns and correlations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import catalog as C
from barline.operators import correlation as R
from barline.operators import leadlag as L
from barline.operators import panel as P
from barline.operators import quality as Q
from barline.operators import series as S
from barline.plans import common
from barline.session import cut_lineage, work_dir
from barline.sources import archives as AR
from barline.sources.tables import merge_by_key, read_table, write_table

TARGET_SERIES = "BTC"
SENTIMENT_SERIES = "fear greed"


# ---------------------------------------------------------------- ingest


def ingest(spark: SparkSession, export: DataFrame, out_dir: str) -> DataFrame:
    """Write the long hourly panel of an export and quarantine unreadable-time rows.

    Both tables are partitioned by feed and overwritten partition by partition,
    so a rerun or a restart after a stop replaces rows and never duplicates them.
    """
    write_table(P.unparseable_rows(export), os.path.join(out_dir, "quarantine"), ["feed_id"])
    panel_path = os.path.join(out_dir, "panel")
    write_table(P.hourly_panel(export), panel_path, ["feed_id"])
    return read_table(spark, panel_path, P.PANEL_DDL)


def hourly_panel_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged export as a long hourly panel table (feed_id, series, field, ts, value)."""
    out_dir = out_dir or work_dir(spark, "hourly_panel")
    return ingest(spark, common.export(spark, source_dir), out_dir)


def zipped_export_read(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged export as delivered in ZIP archives; a report names those without a readable one."""
    out_dir = out_dir or work_dir(spark, "zipped_export")
    archives = spark.read.parquet(common.table_path(source_dir, "export_archives"))
    path = os.path.join(out_dir, "archives")
    report = AR.archive_report(archives)
    write_table(report, path)
    return AR.archived_export(archives, read_table(spark, path, report.schema))


def upsert_export(spark: SparkSession, batch: DataFrame, panel_path: str) -> DataFrame:
    """Merge a later export into a written panel: keys in the batch take its values."""
    # The merge reads its batch several times; hours are parsed and collapsed once.
    return merge_by_key(
        spark,
        P.long_panel(cut_lineage(P.hourly_wide(batch))),
        panel_path,
        keys=["feed_id", "series", "field", "ts"],
        partition_by=["feed_id"],
        schema=P.PANEL_DDL,
    )


# ---------------------------------------------------------------- profiling


def export_series_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each export column parsed into series, field and asset group."""
    return C.catalog_frame(spark, common.export(spark, source_dir).columns)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.column_profile(common.export(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.null_counts(common.export(spark, source_dir))


def time_span_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.time_span(common.panel(spark, source_dir))


def panel_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing hours per feed and series, since lookbacks count rows as if they were hours."""
    return Q.missing_runs(common.closes(spark, source_dir))


def hour_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.hour_duplicates(common.export(spark, source_dir))


def unparseable_time_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.unparseable_times(common.export(spark, source_dir))


def series_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.summary_stats(common.closes(spark, source_dir))


def wide_close_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return common.close_panel(spark, source_dir)


def select_asset_group(spark: SparkSession, source_dir: str, group: str = "commodity") -> DataFrame:
    export = common.export(spark, source_dir)
    members = [c.raw_name for c in C.series_columns(export.columns) if c.group == group]
    return P.hourly_panel(export.select("feed_id", "datetime", *members))


# ---------------------------------------------------------------- series


def rebase_base100(spark: SparkSession, source_dir: str) -> DataFrame:
    panel = common.panel(spark, source_dir)
    return S.rebase(P.closes_long(panel), panel)


def period_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.period_returns(common.closes(spark, source_dir))


def horizon_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.horizon_returns(common.closes(spark, source_dir, *S.KEY_ASSETS))


def forward_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.forward_returns(common.closes(spark, source_dir))


def rolling_mean_24(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.rolling_mean(common.closes(spark, source_dir))


def series_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.series_tail(common.closes(spark, source_dir))


def future_hour_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.future_hours(common.panel(spark, source_dir))


# ---------------------------------------------------------------- correlations


def _close_map() -> dict[str, str]:
    return {s: C.column_name(s) for s in C.close_series()}


def correlation_matrix(closes_wide: DataFrame) -> DataFrame:
    """Every ordered pair of the 29 close series per feed: (feed_id, a, b, n, r)."""
    return R.pair_correlations(
        closes_wide, ["feed_id"], R.all_pairs(C.close_series()), columns=_close_map()
    )


def group_matrices(closes_wide: DataFrame) -> DataFrame:
    """Ordered pairs within each asset group: (feed_id, group, a, b, n, r)."""
    pairs, tags = [], []
    for group in ("crypto", "commodity", "index", "macro"):
        members = [s for s in C.close_series() if C.group_of(s) == group]
        for p in R.all_pairs(members):
            pairs.append(p)
            tags.append(group)
    corr = R.pair_correlations(
        closes_wide, ["feed_id"], pairs, columns=_close_map(), tags=tags
    )
    return corr.withColumnRenamed("tag", "group")


def group_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_matrices(common.closes_wide(spark, source_dir))


def btc_correlation_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every other close series ranked by |r| with BTC, sign kept."""
    closes_wide = common.closes_wide(spark, source_dir)
    others = [s for s in C.close_series() if s != TARGET_SERIES]
    corr = R.target_correlations(
        closes_wide, ["feed_id"], TARGET_SERIES, others, columns=_close_map()
    )
    return corr.withColumn("rank", R.rank_by_strength(corr, ["feed_id"]))


def sentiment_top_features(spark: SparkSession, source_dir: str, k: int = 30, threshold: float = 0.1) -> DataFrame:
    """The ``k`` features most correlated with the fear and greed index."""
    wide = common.wide(spark, source_dir)
    cols = {}
    target_col = None
    for c in C.series_columns(wide.columns):
        if c.field not in ("close", "volume", "value"):
            continue
        if c.series == SENTIMENT_SERIES:
            target_col = c.raw_name
            continue
        cols[f"{c.series}_{c.field}"] = c.raw_name
    cols["__target"] = target_col
    corr = R.target_correlations(wide, ["feed_id"], "__target", [n for n in cols if n != "__target"], columns=cols)
    ranked = corr.withColumn("rank", R.rank_by_strength(corr, ["feed_id"]))
    return ranked.filter(F.col("rank") <= k).select(
        "feed_id",
        "feature",
        "r",
        "rank",
        F.coalesce(F.abs("r") > threshold, F.lit(False)).alias("significant"),
    )


def sentiment_weekly_shift_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of the index with BTC's trailing 1- and 168-row returns on the same hour."""
    closes = common.closes(spark, source_dir, TARGET_SERIES, SENTIMENT_SERIES)
    btc = closes.filter(F.col("series") == TARGET_SERIES)
    rets = S.lagged_returns(btc, {1: 1, 168: 168})
    index = closes.filter(F.col("series") == SENTIMENT_SERIES).select(
        "feed_id", "ts", F.col("value").alias("index")
    )
    # A feed too short for a weekly return still gets its row, with no pairs.
    shifts = F.explode(F.array(F.lit(1), F.lit(168))).alias("k")
    every = common.export(spark, source_dir).select("feed_id").distinct().select("feed_id", shifts)
    paired = every.join(rets.join(index, ["feed_id", "ts"]), ["feed_id", "k"], "left")
    stats = paired.groupBy("feed_id", "k").agg(
        F.regr_count("index", "ret").alias("n"),
        F.regr_sxx("index", "ret").alias("sxx"),
        F.regr_syy("index", "ret").alias("syy"),
        F.regr_sxy("index", "ret").alias("sxy"),
    )
    return stats.select(
        "feed_id",
        "k",
        "n",
        R.pearson(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("r"),
    )


def lead_lag_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which series move before BTC does: correlations of hourly returns over all shifts up to a week."""
    closes = common.closes(spark, source_dir)
    returns = S.period_returns(closes, periods=(1,)).select("feed_id", "series", "ts", F.col("ret").alias("value"))
    # A first row has no return but still counts as a row of its series.
    rows = closes.select("feed_id", "series", "ts").join(returns, ["feed_id", "series", "ts"], "left")
    return L.shifted_correlations(rows, TARGET_SERIES, [s for s in C.close_series() if s != TARGET_SERIES])


# ---------------------------------------------------------------- chapter one


def descriptive_study(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chapter one as a job; writes every side output and returns the full matrix.

    The export is read and collapsed once and the wide panel is checkpointed
    into the job folder, so each report reuses it instead of re-reading.
    """
    out_dir = out_dir or work_dir(spark, "descriptive_study")
    export = common.export(spark, source_dir)
    write_table(Q.column_profile(export), os.path.join(out_dir, "column_profile"))
    write_table(Q.null_counts(export), os.path.join(out_dir, "null_counts"))
    wide_path = os.path.join(out_dir, "wide")
    collapsed = P.hourly_wide(export)
    write_table(collapsed, wide_path, ["feed_id"])
    wide = read_table(spark, wide_path, collapsed.schema)
    panel = P.long_panel(wide)
    closes = P.closes_long(panel)
    write_table(Q.time_span(panel), os.path.join(out_dir, "time_span"))
    write_table(S.rebase(closes, panel), os.path.join(out_dir, "rebased"), ["feed_id"])
    closes_wide = P.close_columns(wide)
    write_table(group_matrices(closes_wide), os.path.join(out_dir, "group_correlations"))
    write_table(S.horizon_returns(closes), os.path.join(out_dir, "horizon_returns"), ["feed_id"])
    matrix_path = os.path.join(out_dir, "correlations")
    write_table(correlation_matrix(closes_wide), matrix_path)
    return read_table(spark, matrix_path, "feed_id bigint, a string, b string, n bigint, r double")
