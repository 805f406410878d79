"""Skyledger: ingest, store and query a feed of weather observations with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
