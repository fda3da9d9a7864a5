"""Text corpus preparation for language-model training: filtering, deduplication, scoring, sharding and packing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
