"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library imports this package. Its task code is pickled by value and shipped
with each job, so executors need only the third-party dependencies, not Tallyhouse itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
