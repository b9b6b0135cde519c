"""Operators for preparing language-model training text.

Every operator takes DataFrames and returns a DataFrame.  Texts are always
processed whole.  Input columns an operator does not name are ignored, so
extra columns cannot clash with its own.
"""
