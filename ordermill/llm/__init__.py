"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

The operators take a DataFrame with an integer id column and a text column. Shared conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Texts are always
  processed whole, so task memory scales with the longest one.
- Documents are ordered by id, nulls last. Different texts with the same id are distinct
  documents, in an arbitrary but deterministic order.
- Output columns overwrite input columns of the same name; extra columns do not affect the result.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
