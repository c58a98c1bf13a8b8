"""Spark jobs for security analytics on web application firewall (WAF) logs.

Three detectors share one log table: directory traversal (a signature rule and a random forest),
reconnaissance (an autoencoder over five-minute windows of client behaviour) and VPS clients (a
longest-prefix join against IP range ownership data).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need only numpy and
# pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
