"""civicpulse: Spark-native analytics for conflict events, search interest, media and economic indicators.

Raw tables are cleaned and deduplicated, rolled up to weekly and monthly spines, turned into
theme features, and related to each other with correlation, lead/lag and lagged-regression
statistics.  Every step is a DataFrame-to-DataFrame function that runs on Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
