"""Numpy routines that tasks run on bounded pieces of the data.

They travel with the task, so executors need numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
