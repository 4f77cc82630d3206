"""Operators that prepare text corpora for training language models.

Documents are rows with a ``doc_id`` and a ``text``. The rest of the library doesn't depend on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
