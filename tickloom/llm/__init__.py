"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator reads ``doc_id`` and ``text``, ignores all other columns
regardless of name, and treats null text as empty. It returns one row per input row, including
duplicate rows and null IDs, so empty input produces an empty DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
