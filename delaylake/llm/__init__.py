"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Both are
nullable and rows may be duplicated; each operator documents how it handles these cases. Additional
columns, regardless of name, are ignored by reporting operators and passed through by operators
that return documents. A word is a sequence of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
