"""Operators that prepare text and vectors for language-model training.

Functions of this package travel to the executors with the tasks that use them,
so only the driver needs the package; executors need numpy and pyarrow.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
