"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Its functions are pickled by value for the
Python workers, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
