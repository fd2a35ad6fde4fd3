"""Turn web pages, documents and conversations into training data for language models.

Nothing outside this package imports it. Operators read only the columns they reference, so other
columns may have any name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
