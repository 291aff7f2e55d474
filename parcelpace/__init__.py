"""Delivery analytics for an online marketplace, on Apache Spark.

The library validates raw order exports, builds a star schema of deliveries, scores delay risk,
refreshes the tables in batch or streaming mode, and exposes operational queries as DataFrames.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so the package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
