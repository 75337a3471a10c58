"""Publish to topics and consume them with Structured Streaming.

Telemetry can arrive hours late, and results must not depend on arrival order. A watermark would
drop late messages, and without one the state store would grow unbounded. The streaming jobs
therefore keep their state in time-partitioned result tables: each micro-batch is reduced to a small
delta and merged into only the affected partitions.
"""
