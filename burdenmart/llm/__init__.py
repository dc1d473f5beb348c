"""Operators that prepare a text corpus for training a language model.

Task code is pickled by value, so executors need this package's dependencies installed but not the
package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
