"""Text corpus preprocessing for language model training. Nothing else in the library depends on it.

Documents are rows with a bigint ``doc_id`` and a ``text``. A word is a sequence of characters other
than ASCII whitespace. All operators handle edge cases the same way:

- Null text is treated as empty, and each text is processed in full regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that pass input columns through overwrite any
  that share a name with an output column.

Each operator documents how it handles null and duplicate ids.

These modules are pickled by value with each job, so the package need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
