"""Text corpus preprocessing for language model training.

Documents are rows with a ``doc_id`` and a ``text``. Text offsets are zero-based code point indices,
and end offsets are exclusive. A column added by an operator replaces any input column of the same
name; all other columns are passed through or ignored, regardless of their names.

Reused intermediate results are written to ``spark.checkpoint.dir``, so jobs survive executor loss.
Groups are reduced with partial aggregation before the shuffle and joined back from a materialised
table, which lets adaptive query execution (AQE) split partitions skewed by hot keys.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
