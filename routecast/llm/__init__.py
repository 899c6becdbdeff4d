"""Operators that prepare a text corpus for training language models.

They take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. All of them follow these rules:

- A null text is treated as an empty string, and texts are never truncated.
- A null ``doc_id`` is preserved, and ranks after all non-null ids when the id decides which document is kept.
- Rows with the same ``doc_id`` and text are duplicates of one document, and get the same result.
- Other columns may have any name. If an operator returns them, a result column replaces one with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
