"""Operators that turn raw documents, pages and conversations into training data.

All operators follow the same input conventions:

- Null text is treated as empty, and input text is never truncated.
- IDs may be null or duplicated. Duplicate rows are counted once per occurrence.
- ``with_*`` functions preserve all rows and columns. An existing column is overwritten only if it
  has the same name as an output column.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
