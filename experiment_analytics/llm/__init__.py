"""Operators that turn a raw document corpus into training data: filters, duplicate removal,
scoring, mixing, tokenisation and packing.

Every operator takes and returns DataFrames and names the columns it reads, so a table may
carry any other columns. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Python functions travel with their tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
