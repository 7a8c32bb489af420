"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames of documents (``doc_id``, ``text`` and any
further columns); :mod:`tagpulse.llm.queries` applies each one to a data folder.

Functions of this package that run in Spark tasks are sent to the executors with the job,
so that the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
