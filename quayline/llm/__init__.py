"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; ``queries`` applies them to the tables in a directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
