"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, each operator preserves all input rows and columns and adds its output
columns. An output column overwrites an input column of the same name; no other names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
