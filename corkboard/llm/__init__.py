"""Operators that prepare text for training language models.

They filter, deduplicate, decontaminate, sanitise, shard, archive, format and pack documents.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
