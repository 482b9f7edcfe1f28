"""Training corpus preparation: filtering, deduplication, decontamination, mixing, packing and audits.

The operators take documents with an integer `doc_id` and a `text` column, and read only the columns
they explicitly name. Nothing else in bellsift imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the `llm` extra's dependencies but not bellsift itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
