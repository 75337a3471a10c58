"""Time series analyses of per-server metrics."""
