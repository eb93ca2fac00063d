"""Preparation of text corpora for language-model training: filter, deduplicate, score, mix, pack.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- a document is identified by its id and text, so null ids are valid, and duplicate rows
  each produce their own identical result row;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""

from pyspark import cloudpickle

import demandcast

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(demandcast)
