"""Operators that prepare text corpora for language-model training.

Each module holds one operator; every operator takes and returns DataFrames and
names its columns in its docstring.  Columns an operator does not name are
ignored, so tables may carry any others.
"""
