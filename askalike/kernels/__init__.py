"""NumPy routines that run inside Spark tasks, on Arrow batches that Spark has already partitioned.

They cover only what built-in functions cannot express efficiently. Their code is pickled by value
with the tasks, so the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
