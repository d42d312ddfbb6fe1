"""Text corpus preparation for language-model training.

Filtering (`quality`, `toxicity`, `language`), deduplication and leak removal (`simhash`,
`repeats`, `decontamination`, `secrets`), audits (`divergence`, `manifest`) and output (`chat`,
`token_files`, `packing`, `sharding`). The rest of the library does not depend on this package.

Unless documented otherwise, operators read a bigint ``doc_id`` and a string ``text``, treat null
text as empty, and process each text without truncation. Operators that add columns overwrite input
columns with the same names; operators that filter or edit documents return the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
