"""nodelearn: multi-label node classification on large graphs with PySpark.

Graphs are ordinary node and link tables. The package validates raw inputs,
cuts leak-free inductive splits, averages neighbour features, and trains and
evaluates a one-layer mean-aggregator model, all as DataFrame jobs in which
only the weights and summary metrics reach the Spark driver.
"""

import sys

from pyspark import cloudpickle

from nodelearn.settings import INPUT_WIDTH, NUM_FEATURES, NUM_LABELS

# The Arrow kernels run in executors' Python workers. Pickling this package's
# functions by value lets those workers run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["NUM_FEATURES", "NUM_LABELS", "INPUT_WIDTH"]
