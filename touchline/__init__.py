"""Build clean football tables with standardized names from an archive of saved feeds and statistics pages."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the Python helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
