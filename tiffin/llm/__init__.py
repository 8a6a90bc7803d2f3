"""Text corpus preparation for language model training: cleaning, filtering, deduplication, scanning and mixing.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented otherwise, they return
one row per input row, with output columns appended to the input columns. An input column with the same name as
an output column is overwritten, and no other column names are reserved. Texts are never truncated, and empty
input produces empty output. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need NumPy, PyArrow, xxhash and zstandard installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
