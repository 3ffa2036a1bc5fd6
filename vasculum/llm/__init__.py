"""Operators that turn a web crawl into training data for language models.

Input DataFrames need a ``text`` column, plus an integer ``doc_id`` for operators that compare documents. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
