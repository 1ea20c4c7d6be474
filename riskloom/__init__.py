"""riskloom: classification and risk scoring on Spark DataFrames.

The package profiles, validates and prepares patient records, splits and
rebalances them, trains and evaluates classifiers with MLlib, scores
batches and streams with a model plus declarative clinical rules, and
reports statistics over the stored assessment log.  Every operator is a
``DataFrame -> DataFrame`` function that takes column names, so the
cardiovascular schema is one preset rather than a hard-wired layout.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship the package's functions to Python workers by value, so Arrow UDFs
    # work on executors where the package is not installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
