"""barline: hourly market time-series analytics on Spark.

Operators take and return DataFrames. They turn merged hourly exports, trade
prints and indicator publications into clean hourly panels; compute returns,
correlations, collinearity diagnostics and principal components; build
lookback windows and leakage-safe splits; and fit, backtest and score price
forecasts, direction classifiers and sentiment regressions.

Every series operator is keyed by ``feed_id`` (one export feed) and, where it
applies, by series, so work spreads over many feeds and series at once.
"""

__all__ = ["session"]
