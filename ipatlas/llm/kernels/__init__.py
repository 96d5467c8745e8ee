"""The array code that runs inside tasks. It is sent along with them, so executors need not have this package."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
