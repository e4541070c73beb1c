"""Operators for preparing language-model training data.

Each module holds one operator; ``jobs`` applies them to the tables of a data
folder.  Nothing outside this subpackage imports it.
"""
