"""Text preprocessing for LLM training: filtering, scanning, scoring, archives and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and ignore all other columns,
regardless of name. Null text is treated as empty. Unless documented otherwise, each input row
produces one output row, so duplicate rows and null ids are preserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
