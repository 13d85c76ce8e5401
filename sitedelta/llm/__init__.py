"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. The operators read ``doc_id`` and ``text``
and ignore other columns regardless of name; row-wise operators pass through the columns listed
in ``keep``. Unless documented otherwise, null text is treated as empty, each input row produces
one output row even if its id is null or duplicated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
