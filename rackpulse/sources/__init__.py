"""Readers and writers for sample files, topics, reports, partitioned tables and scratch space."""
