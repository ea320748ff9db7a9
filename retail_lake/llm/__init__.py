"""Text and embedding preprocessing for LLM training: filtering, deduplication, search, tokenization and packing."""

from pyspark import cloudpickle

import retail_lake

# Pickle the library code by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(retail_lake)
