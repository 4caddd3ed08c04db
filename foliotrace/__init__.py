"""Spark analytics for client portfolios and for the assistant that answers questions about them."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
