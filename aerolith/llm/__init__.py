"""Operators that turn raw documents, pages and conversations into training data.

Functions that run on executors are sent along with the tasks, so the executors need
numpy, pyarrow and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
