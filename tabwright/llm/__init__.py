"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. They read only the
columns they reference, so additional columns can have any name. ``queries`` applies each operator
to a directory of tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
