"""Text preprocessing for language models: counting, encoding, scoring, filtering and packing.

Operators take documents with a string `text` column and, when comparing documents, an integer
`doc_id`. Operators that return one row per document preserve all input rows and columns and add
their own columns, replacing any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
