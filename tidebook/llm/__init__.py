"""Operators for preparing language-model training data.

The Python functions that run inside tasks are sent to the executors by
value, so executors need only PySpark, pyarrow, numpy and the tokenizer
libraries, not an installed copy of this package.
"""

from tidebook.session import ship_by_value

ship_by_value(__name__)
