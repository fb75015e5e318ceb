"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
returns one row per input row, with its output columns appended to the input columns. An output
column replaces any input column of the same name, and empty input produces an empty result.
"""
