"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring and tokenization.

Operators read only their documented columns and ignore all others, regardless of name. Filters return the input
columns unchanged. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
