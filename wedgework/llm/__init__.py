"""Text corpus preparation for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text``, and all follow these conventions:

* Null text is treated as an empty string, and text is always processed in full.
* Rows with a null ``doc_id`` cannot be identified in the output, so they are ignored and filters drop them.
* Other columns are read only if an operator references them, so they can have any name. Filters preserve them.
* Empty input produces an empty result with the usual schema.

Each operator's docstring describes how it handles ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
