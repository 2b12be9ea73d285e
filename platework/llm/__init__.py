"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Operators that evaluate documents take a DataFrame
with a ``text`` column and add result columns, overwriting any input column of the same
name. ``queries`` applies each operator to a folder of tables.
"""
