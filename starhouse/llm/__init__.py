"""Text preprocessing for language model training: archives, filters, deduplication and mixing.

Operators read only the columns they specify and ignore any others. Those that filter or rewrite
documents preserve all input columns; the rest return a fixed schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
# For this to work, code that runs on executors must not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
