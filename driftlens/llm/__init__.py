"""Operators for preparing language-model training text.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to whole tables.  Nothing outside this subpackage imports it.
"""
