"""Text preprocessing for language model training: archives, filtering, deduplication and packing.

Operators take a DataFrame with `doc_id` and `text` columns. Conversation and manifest operators have
their own schemas and rules. All other operators follow these conventions:

- Null text is treated as empty. Texts of any length are processed without truncation.
- Documents are ordered by `doc_id`, with nulls last. Different texts with the same id are distinct
  documents, and a hash of the text is the tiebreaker.
- Rows with the same id and text are the same document. They all get the same result, and none is
  treated as an earlier occurrence of another.
- Other columns are never read, regardless of their names. Filters pass them through unchanged; the
  only exception is `repeats.apply_kept_text`, which updates the length in `n_chars`.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
