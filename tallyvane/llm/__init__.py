"""Corpus preparation for language model training: filtering, deduplication, mixing, encoding."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
