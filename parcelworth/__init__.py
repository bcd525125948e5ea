"""Home valuation on Spark, from raw assessor extracts to backtested price models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the few functions that run on executors are serialized with
# their tasks and the package does not have to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
