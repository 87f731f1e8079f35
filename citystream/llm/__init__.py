"""Corpus preparation for language-model training: scanning, fingerprints, dedup, packing.

Functions that run on executors are pickled by value, so executors need
PySpark, numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
