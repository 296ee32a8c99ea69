"""Operators that turn a web crawl into a corpus for training a language model.

The rest of the library does not depend on this package. ``queries`` applies each operator to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
