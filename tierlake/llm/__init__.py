"""Operators that prepare text for training language models.

Each module holds one operator as a DataFrame → DataFrame function with its own
parameters; ``jobs`` applies them to the ``documents`` and ``pages`` tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks carry these modules' functions with them, so executors need no copy of the package.
register_pickle_by_value(sys.modules[__name__])
