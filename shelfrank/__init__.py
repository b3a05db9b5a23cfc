"""Product review analytics on Apache Spark.

* ``functions``: column expressions for text, labels, vectors and prompts.
* ``core``: skew-resistant Spark utilities.
* ``operators``: DataFrame transformations.
* ``sources``: review files, input tables, persisted tables and exports.
* ``jobs``: batch jobs that write their results to a directory.
* ``streaming``: jobs that update those results incrementally as data arrives.
* ``plans``: named queries over a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
