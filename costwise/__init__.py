"""costwise: cost analytics for chatbot usage, built on Spark DataFrames.

The package ingests per-conversation usage records, validates and enriches
them with cost features and anomaly flags, loads them into stored tables,
and answers KPI, profiling, time-series, findings and high-cost prediction
questions over them.  Every operator is a function from DataFrames to
DataFrames; the ``jobs`` package wires them to input tables by path.
"""

__version__ = "0.1.0"

import sys as _sys


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so executors
    need not have it installed (pandas UDFs and grouped maps use it)."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
