"""NumPy kernels that process one batch of rows in a task. Spark creates and sizes the batches.

These modules are pickled by value and shipped with each job, so the package need not be installed
on the executors. They must therefore not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
