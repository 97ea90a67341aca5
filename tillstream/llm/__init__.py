"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
