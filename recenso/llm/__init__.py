"""Text corpus preparation for language-model training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this subpackage. `recenso.llm.jobs` runs each operator over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
