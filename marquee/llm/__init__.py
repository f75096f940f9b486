"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Task functions are pickled by value, so
executors need NumPy, pandas, PyArrow, tokenizers and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
