"""Forecasting models: global models, per-city models and models loaded from the registry."""

import sys

from pyspark import cloudpickle

# Pickle the numeric kernels by value with the tasks that use them, so executors need only NumPy, pandas and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
