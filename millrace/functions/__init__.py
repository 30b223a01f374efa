"""Column expressions and schema helpers. Nothing here triggers a Spark job."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
