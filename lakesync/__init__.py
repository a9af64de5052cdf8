"""lakesync: snapshots and change logs to clean, current-state tables on Spark."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers (pandas UDFs and
# mapInPandas bodies) are shipped by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
