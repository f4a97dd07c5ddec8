"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; next to each stands
the job that applies it to a data folder.  Nothing else in the library
imports this subpackage.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
