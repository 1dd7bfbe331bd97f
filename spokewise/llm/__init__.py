"""Operators that prepare a text corpus for training language models.

These modules define the Spark transformations; ``kernels`` holds the NumPy routines that tasks
apply to bounded chunks of data. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
