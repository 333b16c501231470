"""Operators that prepare text for training language models: filtering, deduplication, mixing and packaging.

All operators follow three conventions. Null text is treated as an empty string. An output column overwrites any
input column of the same name, and other input columns never conflict with it. Each task processes one bounded
batch at a time, so memory usage scales with the longest text rather than the corpus size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its array code ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
