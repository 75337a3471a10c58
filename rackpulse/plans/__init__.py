"""Batch jobs and analyses, grouped by domain.

Each module contains DataFrame transformations, jobs that read and write the given paths, and named
queries that run them against a data directory. Named queries write only to scratch storage.
"""
