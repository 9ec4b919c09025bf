"""Text corpus preprocessing for language model training.

The operators extract, filter, deduplicate, sanitize, mix, shard and tokenize documents. Each takes
DataFrames and input column names; ``queries`` applies them to stored tables. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
