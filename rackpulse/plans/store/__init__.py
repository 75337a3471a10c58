"""The metric store, a typed long-format table of readings, and its load and maintenance jobs."""
