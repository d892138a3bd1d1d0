"""Credit-risk analytics on Spark: from source files to explainable lending decisions."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy routines that run inside tasks work without installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
