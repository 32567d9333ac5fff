"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator reads the ``doc_id`` (integer) and ``text`` columns,
treats null text as empty, passes all other columns through, and overwrites any that share a name
with an output column. Long texts are never truncated. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
