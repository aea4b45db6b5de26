"""Operators that turn a document corpus into training data: quality scores,
near-duplicate and repeated-passage removal, source mixing, toxicity scores,
tokenisation and token files, web archives, vector deduplication and URL
filtering.

Every operator takes and returns DataFrames.  ``aurix.llm.jobs`` applies them to
the tables of a data folder.  Functions of this package that run inside Spark
tasks travel with the job, so only the submitting process needs the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
