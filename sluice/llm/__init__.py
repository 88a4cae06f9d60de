"""Operators for preparing language-model training text: scans, filters, deduplication, encoding.

What runs in Python inside tasks travels with the job by value, so executors
need numpy, pandas and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
