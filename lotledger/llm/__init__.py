"""Text corpus preparation for LLM training: filtering, deduplication, search, source mixing and sequence packing.

Every operator takes DataFrames and returns a DataFrame. Unless documented otherwise, it preserves all input rows and
columns and adds its output columns, overwriting any with the same name. ``jobs`` applies the operators to a directory
of tables, and ``kernels`` contains the array routines that run on executors.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
