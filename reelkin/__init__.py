"""Collaborative filtering and clustering over movie ratings, on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` end-to-end jobs, and ``streaming`` tables that are updated
incrementally as input arrives.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run inside tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
