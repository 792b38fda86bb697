"""Text corpus preparation for language model training. Nothing else in Hemline depends on this."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
