"""A bronze, silver and gold lake for retail sales and customer data, built on PySpark."""

import sys

from pyspark import cloudpickle

# The few Python helpers that run inside tasks travel with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
