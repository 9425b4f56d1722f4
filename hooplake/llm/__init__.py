"""Text corpus preparation for language model training: filtering, deduplication, search and packing.

Nothing else in the library depends on this package. Documents are rows with an integer `doc_id` and a `text` column.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
