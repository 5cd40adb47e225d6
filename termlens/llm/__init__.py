"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. All operators treat null
text as empty and invalid UTF-8 bytes as U+FFFD, process texts without truncation, and return an empty result for
empty input. Nothing else in termlens depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need termlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
