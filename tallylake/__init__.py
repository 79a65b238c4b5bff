"""Spark jobs and analyses for a questionnaire that is fielded in yearly editions.

Raw CSV deliveries (bronze) are loaded into one table per edition (silver), then combined into one
unified table (gold), from which the reports and analyses are computed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
