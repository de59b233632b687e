"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and packing.

Operators take DataFrames of documents with `doc_id` and `text` columns, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Every input row is a separate document, even if its `doc_id` is null or duplicated.
- Empty input produces empty output.
- Extra columns never affect a score. When passed through, they are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
