"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``jobs`` has thin
entry points of ``(spark, data_dir)`` that apply them to whole tables.

Functions of this package that run inside Spark tasks are shipped with the
task, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
