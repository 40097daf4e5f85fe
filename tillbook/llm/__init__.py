"""Filter, deduplicate, mix and encode text corpora for language model training.

Operators take a DataFrame with `doc_id` and `text` and ignore other columns, regardless of name.
Unless documented otherwise, they handle edge cases the same way: null text is treated as empty,
rows with a null `doc_id` are dropped, rows are deduplicated by `doc_id` (keeping the longest
text), and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
