"""Prepare text corpora for language-model training: filter, deduplicate, mix, encode and pack.

This subpackage depends on the library's shared helpers; nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
