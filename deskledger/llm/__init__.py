"""Text preprocessing for language-model training: filtering, deduplication, formatting, tokenization and packing.

The document operators take a DataFrame with an integer `doc_id` and a `text` column. They share these rules:

- Extra columns pass through regardless of name, except that an output column replaces one with the same name.
- Null text has no words, lines or tokens. A null `doc_id` is a valid id and sorts last.
- Rows with the same id but different text are distinct documents. Each operator documents how it handles
  rows where both id and text are duplicated.
- Empty input produces empty output with the usual schema.
- Texts are processed whole. A task holds a few megabytes of text in memory at a time, or one text if that is larger.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
