"""Outlier detection, clustering and frequent-item mining for large tables and streams on Spark.

* ``functions``: SQL expressions for geometry, parsing, timestamps and random sampling.
* ``operators``: DataFrame transformations.
* ``sources``: readers, writers, catalog tables, and state tables persisted between job runs.
* ``jobs``: parameterized batch jobs that write their results.
* ``streaming``: restartable Structured Streaming jobs.
* ``models``: models that can be fitted, saved and applied later.
* ``plans``: predefined queries over a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
