"""Operators that prepare and inspect text collections for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` binds them to the
``documents`` and ``pages`` tables of a dataset folder.  A NULL text counts as empty,
columns the operator does not name pass by unread, and an empty table gives an empty
result.  What else is special for one operator stands in its own docstring.
"""
