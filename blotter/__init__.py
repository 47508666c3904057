"""Spark jobs that turn a paged police-incident feed into typed, documented and enriched tables.

Functions of this package that run inside Spark tasks (page landing, page
checks, sketches) are shipped to the executors by value, so the executors
need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
