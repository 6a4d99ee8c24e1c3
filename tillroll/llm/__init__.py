"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its functions are pickled by value with each
task, so executors only need numpy, pyarrow and the other third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
