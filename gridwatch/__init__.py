"""Change-data-capture over workbook snapshots, as Spark jobs.

The package's pandas UDFs and pandas batch functions are shipped to executors
by value, so Python workers need no installed copy of the package: a job runs
the same whether or not the package is on the executors' path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
