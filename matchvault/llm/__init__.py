"""Text corpus preparation for language model training: filter, deduplicate, mix, pack and shard.

Operators read only their documented columns and return only ids and their own results, so other
input columns cannot cause name collisions. Null text is treated as empty, and empty input produces
empty output. Operators that relate rows to each other require ids; see
:func:`tables.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
