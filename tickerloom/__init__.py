"""Spark jobs for daily market data, forecasts and portfolio risk."""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors need NumPy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
