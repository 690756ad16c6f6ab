"""Text corpus preparation for language model training: filtering, deduplication, decontamination and packing."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
