"""Spark jobs that turn a spacecraft mission's raw text feeds into a queryable warehouse."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
