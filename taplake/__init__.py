"""A PySpark medallion data lake (bronze, silver and gold) for a brewery catalog."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the Python helpers used in tasks by value, so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
