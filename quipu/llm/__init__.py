"""Operators for preparing text corpora: scoring, cleaning, deduplicating, mixing, packing, search.

Functions that run inside tasks are pickled by value, so executors need NumPy,
PyArrow and the hashing libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
