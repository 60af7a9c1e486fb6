"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its third-party dependencies but not the package itself.
# This only works as long as executor-side code calls nothing in the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
