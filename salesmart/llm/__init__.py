"""Operators that prepare text for training language models.

Unless stated otherwise, a *document* is a row with an integer ``doc_id`` and a ``text`` column.
Extra columns may have any name and are passed through or ignored, except that an operator's output
columns overwrite input columns of the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
