"""Preparing text corpora for training language models: filtering, de-duplication,
scoring, mixing, packing and token files over tables of documents.

Every operator takes DataFrames and returns DataFrames.  Functions that run in Python
workers are shipped by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
