"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame-to-DataFrame operator; ``queries`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need NumPy, pandas and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
