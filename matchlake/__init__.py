"""Migration, integrity, privacy and analytics jobs for a dating platform's data, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
