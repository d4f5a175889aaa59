"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``jobs`` holds
the runnable jobs over a data folder.  Nothing outside this subpackage imports
it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions run by tasks travel with the plan, so executors need no copy of the package.
register_pickle_by_value(sys.modules[__name__])
