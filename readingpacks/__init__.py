"""Participation statistics and reading packs from the responses to a public consultation."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few executor-side helpers by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
