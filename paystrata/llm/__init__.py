"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Every operator treats null
text as an empty string, processes full documents of any length, and returns no rows for an empty corpus.
Additional columns may have any name: reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
