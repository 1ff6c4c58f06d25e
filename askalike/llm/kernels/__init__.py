"""NumPy kernels that the corpus operators run inside Spark tasks, on chunks of bounded size.

The kernels are pickled by value and shipped with the tasks, so the library need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
