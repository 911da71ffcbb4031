"""Loan-applicant risk analytics on Spark: cleaning, features, training, scoring and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need only numpy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
