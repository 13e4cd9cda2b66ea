"""Operators for preparing language-model training text: deduplication, scrubbing, scoring, mixing, encoding."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
