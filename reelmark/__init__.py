"""Movie-rating analytics and recommendations on Apache Spark."""

import sys

from pyspark import cloudpickle

from reelmark.session import cluster_session, local_session
from reelmark.sources.dataset import Dataset

__all__ = ["Dataset", "cluster_session", "local_session"]

# Pickle the few NumPy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
