"""Loading, statistics, search documents and recommendations for a film site, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used inside tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
