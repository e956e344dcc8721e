"""Operators that turn a web corpus into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package with each task, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
