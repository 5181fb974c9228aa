"""Filter, deduplicate, mix, tokenize and pack text for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Each operator
documents any other columns it reads and tolerates extra columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
