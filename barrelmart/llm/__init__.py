"""Operators that prepare a text corpus for language model training.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted
otherwise, an operator preserves all input rows and columns, and its output columns overwrite any of
the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
