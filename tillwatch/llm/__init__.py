"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column; some operators also read ``lang`` and
``source``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's helpers with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
