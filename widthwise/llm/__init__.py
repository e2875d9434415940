"""Operators that turn web pages and documents into training data for language models.

Nothing else in widthwise imports this package. See README.md in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
