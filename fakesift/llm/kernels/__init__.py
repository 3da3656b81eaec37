"""Executor-side helpers that process one batch, page or file at a time.

They are pickled by value with each task, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
