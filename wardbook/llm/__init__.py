"""Text corpus preparation for language model training: extraction, filtering, deduplication, scoring and layout.

Every operator takes a DataFrame and returns one row per input row, with result columns added. A result column
overwrites any input column of the same name; all other columns pass through unchanged, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value, so executors need NumPy, Arrow and xxhash installed but not wardbook.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
