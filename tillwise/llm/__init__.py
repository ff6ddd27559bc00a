"""Text corpus preparation for language model training: labelling, deduplication, decontamination and packing.

Each document is a row with an integer `doc_id` column and a `text` column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with task closures and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
