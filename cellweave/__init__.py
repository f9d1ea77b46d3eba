"""Single-cell RNA atlas analysis as PySpark jobs."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
