"""Sending the library's few numpy helpers along with the tasks that call them."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
