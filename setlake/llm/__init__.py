"""Text corpus preprocessing for language model training.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Operators that return documents
preserve all input columns, regardless of name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
