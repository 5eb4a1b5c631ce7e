"""Track the correlation between a signal in review text and a numeric time series with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
