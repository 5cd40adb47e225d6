"""Models fitted to the logs. Row-level work runs in Spark; only aggregates and coefficients are collected."""
