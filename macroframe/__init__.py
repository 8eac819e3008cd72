"""Spark jobs for economic time series and an assistant that answers questions about them.

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``sources``: readers and writers.
* ``plans``: end-to-end batch jobs, each called as ``job(spark, data_dir, ...)``.
* ``streaming``: streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
