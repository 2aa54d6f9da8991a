"""Operators that turn a text corpus into training data: extract, filter, deduplicate, tokenize."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
