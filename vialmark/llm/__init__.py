"""Operators that turn raw text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that return their
input rows pass other columns through. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
