"""Prepare text corpora for training language models: filter, deduplicate, format, shard and pack.

Nothing else in the library imports this subpackage. Its code is pickled by value and shipped with
the tasks, so executors need the third-party libraries installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
