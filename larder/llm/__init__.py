"""Operators that prepare text corpora for language model training. The rest of the library does not import them.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, ignores
other columns, treats null text as empty and drops rows with a null ID.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
