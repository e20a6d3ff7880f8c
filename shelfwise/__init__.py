"""Shelfwise: build, evaluate and explore book recommenders on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the NumPy helpers with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
