"""NumPy and Arrow helpers that run inside tasks, one batch at a time.

They are pickled by value with the task that uses them, so this package need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
