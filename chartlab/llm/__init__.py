"""Corpus preprocessing for language model training: filtering, deduplication, mixing and sharding.

All operators handle edge cases consistently:

- Null text is treated as an empty string, text is never truncated on read, and empty input
  produces empty output.
- Operators that add columns preserve every row, including duplicates. New columns overwrite
  existing columns of the same name; all others pass through.
- Operators that return one row per ID read only the columns they reference. They drop rows with
  a null ID and deduplicate the rest by ID (``tables.deduplicate_by_key``).
"""

import sys

from chartlab.runtime import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
