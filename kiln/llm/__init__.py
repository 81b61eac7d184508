"""Corpus preparation for language-model training data.

Operators over tables of documents and web pages: scoring, filtering,
near-duplicate detection, decontamination, sharding, tokenization and web
archives.  ``kiln.llm.jobs`` applies each of them to a folder of tables.

Functions of this package that run inside tasks are sent with the job, so
executors need numpy, pyarrow and the tokenizer libraries but not kiln itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
