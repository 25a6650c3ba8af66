"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame; :mod:`stockcast.llm.queries` applies them to stored tables.
Unless documented otherwise, all operators handle edge cases the same way:

* Null text is treated as an empty string, and long texts are never truncated.
* Duplicate rows are preserved and get identical results. A null ID is treated as a regular ID and sorts last.
* Empty input yields an empty result with the usual schema.
* Extra columns pass through, but are overwritten if they share a name with an output column.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss. Joins on potentially
skewed keys rely on adaptive query execution (AQE), which is enabled by default, to split skewed partitions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
