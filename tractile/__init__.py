"""Spark jobs that build filing rates and maps from census boundaries, household counts and eviction filings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers by value with the tasks that use them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
