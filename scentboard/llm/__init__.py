"""Operators that turn a crawl into training data for language models.

All of them take DataFrames and the names of the columns to work on. Other columns may have any
name; where an operator adds a column, it replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
