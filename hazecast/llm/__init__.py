"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and:

- treats null text as an empty string, and never truncates a text, regardless of length;
- splits words on ASCII whitespace;
- treats every row as a document, even if its id is null or duplicated. Null ids sort first;
- ignores extra columns, regardless of their names;
- returns an empty DataFrame with the usual output schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle the numeric kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
