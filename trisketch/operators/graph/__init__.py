"""Operators on undirected graphs.

A graph is a DataFrame with the 64-bit columns ``src`` and ``dst``. Unless documented otherwise,
operators accept raw edges and ignore direction, null endpoints, self-loops and duplicates.
Operators that accept ``keys`` treat each key as a separate graph; keys must not be null.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
