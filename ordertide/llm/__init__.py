"""Operators that turn raw documents, pages and embeddings into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
returns one row per input row, including duplicates, and treats null text as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
