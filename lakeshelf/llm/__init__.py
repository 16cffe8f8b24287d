"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the
tables of a folder.  Functions that run inside Spark tasks are sent to the executors by value, so
the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
