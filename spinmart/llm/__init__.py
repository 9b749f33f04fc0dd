"""Operators that turn raw documents into training data for language models.

Each operator takes and returns DataFrames. Documents require the columns `doc_id` and `text`; other
columns are passed through or ignored, and are overwritten by an output column of the same name.
`queries` applies every operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
