"""Column expressions and small per-value helpers used inside Spark tasks."""
