"""Text corpus preprocessing for language model training.

The operators take DataFrames and use the library's shared helpers; nothing else in the library
depends on them. :mod:`dutylens.llm.jobs` applies each operator to its table in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
