"""Preparation of text corpora for training language models.

Each module holds one operator over a ``documents`` table and the job that
applies it to a stored table.  Operators keep every row they are given: an
unusual document (null or empty text, very long text, repeated row) gets the
defined result that the operator's docstring states.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions they run with each job and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
