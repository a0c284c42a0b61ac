"""Neighbourhood-based movie recommendations on Apache Spark, from raw rating ingestion to serving."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the numpy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
