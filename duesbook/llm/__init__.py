"""Operators that turn a raw text corpus into training data for language models.

The scanners (``licenses``, ``secret_scan``, ``pii``) and ``toxicity`` evaluate individual documents, and ``extraction``
extracts documents from web pages. ``exact_dedup``, ``simhash`` and ``embedding_dedup`` find duplicates. ``mixing`` and
``packing`` arrange the remaining documents for training. ``queries`` binds each operator to a folder of tables.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
