"""DataFrame operators: statistics, ranking, candidates, lookups, model."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
