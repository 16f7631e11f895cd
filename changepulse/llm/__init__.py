"""Operators that prepare a text corpus for language-model training, as Spark jobs.

Functions of this package that run inside tasks are shipped with the job by
value, so executors need numpy and pyarrow but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
