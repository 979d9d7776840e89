"""Operators that prepare text and embeddings as training data. See ``README.md`` in this folder.

Nothing else in candleflow depends on this package, so deployments can omit it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need candleflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
