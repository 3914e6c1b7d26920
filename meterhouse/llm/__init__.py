"""Text preparation for language-model training: extract, filter, deduplicate, search and pack.

Operators take DataFrames and read only their required columns, so extra columns never conflict.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
