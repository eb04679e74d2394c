"""Text-corpus and web-access-log analytics as Spark DataFrame operators.

The package is pickled by value when Spark ships Python functions (the few
Arrow-batched helpers) to workers, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
