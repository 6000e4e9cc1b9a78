"""Operators that prepare web-scale text for language-model training."""

import sys

from pyspark import cloudpickle

# Python tasks carry this package's code and models with them, so executors need no installation.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
