"""Operators that prepare a text corpus for training language models.

They take a DataFrame with `doc_id` and `text` columns, and nothing else in the library depends on
them. Their numpy routines are pickled by value with each task, so executors need numpy, pyarrow
and xxhash but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
