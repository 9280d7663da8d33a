"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all handle edge cases the same way:

* null text is treated as an empty string, and text is always processed in full;
* null ids are passed through, and each duplicate row produces its own result;
* empty input produces an empty result with the usual schema;
* extra columns are never read. Operators that add columns to their input preserve them, unless an
  output column overwrites one with the same name.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
