"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with `doc_id` (an integer) and `text`. Unless documented otherwise, an operator
preserves all input rows and columns and appends its output columns. An existing column with the same
name as an output is overwritten; all others are unchanged. Null text is treated as an empty string,
and an empty corpus produces an empty result with the usual output schema.

Intermediate data is written to `spark.checkpoint.dir`, and all randomness comes from seeded row hashes,
so a task retried after executor loss produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
