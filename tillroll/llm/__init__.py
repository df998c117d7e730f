"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. See ``README.md`` in this directory for details on each operator.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
