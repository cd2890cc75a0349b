"""Operators that prepare text, vectors and conversations for training language models.

Functions of this package travel to the executors by value, so these need no
installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
