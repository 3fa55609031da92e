"""gapcast: overnight price-gap analytics on end-of-day market files, built on Spark.

The package reads daily equity and derivatives file rows, derives per-symbol
session features (volume-weighted price, call and put open interest, put/call
ratio), labels each session by how the next one opens, trains and evaluates a
random forest with Spark ML and ranks next-session probabilities.  Every step is
a DataFrame transformation so that it scales with the number of symbols, files
and years.
"""

__all__ = ["functions", "sources", "operators", "ml", "plans", "streaming", "jobs"]
