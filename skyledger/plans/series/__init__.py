"""Per-place time series jobs."""
