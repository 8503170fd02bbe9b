"""Equity price analytics on Spark.

From delivered end-of-day bars and a listings export, the package curates one bar per
symbol and session, builds a forward-filled daily price panel, and derives returns, risk
statistics, drawdown episodes, distributions, correlations, sector performance and
per-symbol forecasts. Every step is a function from DataFrames to a DataFrame, so a job
is a composition that Catalyst plans as a whole.
"""

__version__ = "0.1.0"
