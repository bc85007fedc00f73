"""Job-advertising analytics on Spark.

Rolls raw ad events and listing records up into per-ad features, cleans and
encodes them, fits Spark ML models that forecast paid applications, compares
feature sets and penalties by cross-validation, and exports train/test sets.
Every job is a DataFrame plan; nothing passes whole through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
