"""NumPy kernels that run inside Spark tasks on batches of bounded size.

They implement what built-in Spark functions cannot express: top-k search without materializing
rejected pairs, and non-negative least squares. They are pickled by value, so executors need
NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
