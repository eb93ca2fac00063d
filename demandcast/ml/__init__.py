"""Training, scoring and explaining forecasters.

Spark partitions the rows; tasks run NumPy matrix operations on Arrow batches. Only
weights and aggregates are collected to the driver.
"""

from pyspark import cloudpickle

import demandcast

# Pickle task functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(demandcast)
