"""General-purpose DataFrame operators that Spark lacks, with no finance-specific logic."""

import sys

from pyspark import cloudpickle

# This package contains the few functions that run on executors. Pickle them by value so that they
# work on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
