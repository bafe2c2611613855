"""Event-time analytics on Spark: windows, triggers, late data, joins and log replay."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with the task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
