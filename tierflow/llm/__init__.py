"""Operators that turn crawled text into training data for language models."""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with the job, so this package need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
