"""Operators for preparing large text corpora as language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; ship them by value so executors do
# not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
