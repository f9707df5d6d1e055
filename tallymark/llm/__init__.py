"""Training corpus preparation: cleaning, deduplicating, tokenizing, packing, sharding and searching documents.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Ids may be duplicated or null, and a null id sorts as
the largest value. Words are delimited by ASCII whitespace, and invalid UTF-8 bytes are decoded as U+FFFD.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
