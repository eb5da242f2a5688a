"""Operators for preparing training text: filtering, deduplication, tokens, packing and search.

Each module holds one operator with a general interface, and a function of
``(spark, root)`` that applies it to a whole table of a data folder.  The rest
of the library does not import this package.

Functions that run in Python workers are shipped by value, so the workers need
the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
