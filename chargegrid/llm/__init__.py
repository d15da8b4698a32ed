"""Operators for preparing language-model training data, as Spark jobs over DataFrames.

Worker-side functions of this package travel to the executors by value, so executors need
only PySpark, numpy, pandas and the libraries an operator names.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
