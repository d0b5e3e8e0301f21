"""Compute stock index factor exposures with Spark from weekly CSV inputs."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
