"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Most take *documents*: a DataFrame with an integer ``doc_id``, a string ``text`` and any other columns. These operators
handle edge cases consistently:

- Every row is a separate document, including duplicate rows and rows with a null or duplicate ``doc_id``. Where order
  matters, null ids sort last, and rows with the same id are ordered by the MD5 of their text.
- Texts are processed in full. Null text is treated as empty, but stays null if the operator returns the text.
- Other columns pass through regardless of name or value, unless a result column of the same name replaces them.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
