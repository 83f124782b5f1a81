"""Used-vehicle listings and hourly weather on Spark: loads, models, reports and streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so that this package
# does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
