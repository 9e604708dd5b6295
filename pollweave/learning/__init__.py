"""Models fitted to polls and results. Spark aggregates the data; only size-checked tables are collected."""
