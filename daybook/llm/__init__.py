"""Operators that turn a text corpus into training data for language models.

Nothing else in Daybook depends on this subpackage. ``jobs`` applies each operator to its input table in a
data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
