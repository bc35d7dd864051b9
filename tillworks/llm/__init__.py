"""Prepare a text corpus for training: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- A *word* is a sequence of characters other than ASCII whitespace. A null text has no words.
- Rows with a null ID are dropped, and the rest are deduplicated by ID (see ``corpus.deduplicate_by_id``).
- Extra input columns do not affect an operator. An output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
