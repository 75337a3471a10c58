"""Server telemetry on Spark: publish, ingest, window, alert and analyse."""

__version__ = "0.1.0"
