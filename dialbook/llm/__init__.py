"""Text corpus preprocessing for language model training.

Operators accept DataFrames from any source; ``queries`` applies them to a directory of tables.
Operators that add columns preserve all rows and all other columns. An input column with the same
name as an added column is overwritten; no other names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
